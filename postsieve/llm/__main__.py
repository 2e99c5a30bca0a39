"""``python -m postsieve.llm QUERY TABLES OUTPUT`` runs a predefined query and writes its result."""

import argparse

from postsieve.llm import queries
from postsieve.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.document_secrets,
        queries.near_duplicate_groups,
        queries.document_languages,
        queries.benchmark_overlap,
        queries.repeated_passages,
        queries.source_mix,
        queries.archived_pages,
        queries.formatted_transcripts,
        queries.document_personal_data,
        queries.shared_openings,
        queries.leading_collocations,
        queries.similar_text_groups,
        queries.similar_text_pairs,
        queries.similar_text_links,
    )
}


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m postsieve.llm",
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those below"
    )
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    QUERIES[args.query](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
