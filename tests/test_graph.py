import random

import pytest

from tests.support import assert_same_rows
from wardlens.operators.graph import group_by_shared_token
from wardlens.runtime import create_local_df


@pytest.mark.parametrize("edges_per_batch", [40, 10_000])
def test_connected_components_for_long_chains_hubs_and_isolated_nodes(
    spark, edges_per_batch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch)
    chain = random.Random(2).sample(range(100, 400), 300)
    member_tokens = [
        (member, f"link {index + offset}")
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    member_tokens += [(member, "hub") for member in range(500, 700)] * 2
    member_tokens += [(1, None), (2, None), (3, "own")]

    groups_df = group_by_shared_token(
        create_local_df(session, member_tokens, "member int, token string"),
        "member",
        "token",
    )

    expected = [(member, 100, 300) for member in chain] + [
        (member, 500, 200) for member in range(500, 700)
    ]
    assert_same_rows(groups_df, [*expected, (1, 1, 1), (2, 2, 1), (3, 3, 1)])
