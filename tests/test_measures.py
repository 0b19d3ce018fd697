from tests.support import (
    V1,
    V2,
    V3,
    V4,
    assert_same_rows,
    measure,
    rows,
    shuffle_written,
    write_raw,
)
from wardlens.analyses import measures
from wardlens.queries.measures import measure_score_trend
from wardlens.runtime import create_local_df


def test_null_scores_are_filtered_before_shuffle(spark, tmp_path):
    unscored = [measure(str(key), "HAI", "Not Available") for key in range(200)]
    trend = measure_score_trend(
        spark, write_raw(tmp_path, infections=[*unscored, measure("1", "HAI", "2")])
    )
    with shuffle_written(spark) as shuffle_metrics:
        assert len(rows(trend)) == 1
    assert 0 < shuffle_metrics["rows"] <= 2


def test_trend_deduplicates_scores_and_skips_nulls(spark):
    vintage_scores = [
        (V1, 1.0),
        (V1, 1.0),
        (V1, -3.0),
        (V1, None),
        (V2, None),
        (V2, None),
        (V3, 0.0),
        (V4, None),
    ]
    series_keys = [
        ("1", "Spending", "A"),
        ("1", "Spending", "a"),
        ("", "Spending", ""),
        (None, "Spending", None),
    ]
    scores = create_local_df(
        spark,
        [(*key, *pair) for key in series_keys for pair in vintage_scores]
        + [("2", "Spending", "A", V1, None)],
        "provider_ccn string, measure_domain string, measure_id string, vintage string, score double",
    )
    expected_trend = [(V1, 1.0, None, None, None), (V3, 0.0, V1, 1.0, -1.0)]
    assert_same_rows(
        measures.measure_score_trend(scores),
        [(*key, *row) for key in series_keys for row in expected_trend],
    )
    assert rows(measures.measure_score_trend(scores.limit(0))) == []
