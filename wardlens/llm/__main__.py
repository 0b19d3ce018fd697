"""Run a predefined corpus query and write its result: `python -m wardlens.llm NAME DATA_DIR PATH`."""

import argparse
from collections.abc import Sequence

from wardlens.llm import queries
from wardlens.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.document_languages,
        queries.document_quality,
        queries.near_duplicate_documents,
        queries.document_toxicity,
        queries.document_shards,
        queries.near_duplicate_embeddings,
        queries.source_mix,
        queries.nearest_embeddings,
        queries.personal_data,
        queries.document_tokens,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    query_help = "\n".join(
        f"  {name:26} {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = argparse.ArgumentParser(
        "python -m wardlens.llm",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "data_dir",
        help="folder of documents.parquet, labels.parquet and embeddings.parquet",
    )
    parser.add_argument("path", help="new path to write the result to, as Parquet")
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.data_dir).write.parquet(args.path)


if __name__ == "__main__":
    main()
