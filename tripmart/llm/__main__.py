"""Runs a text operator on a data folder and stores its result: ``python -m tripmart.llm``."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import fingerprints, html_extraction, queries, url_filter
from tripmart.llm.tables import read_table
from tripmart.llm.token_files import write_token_files
from tripmart.session import build_session

Query = Callable[[SparkSession, str], DataFrame]

REPORTS: dict[str, Query] = {
    "contamination": queries.benchmark_contamination,
    "near-duplicates": queries.near_duplicate_classes,
    "conversations": queries.formatted_conversations,
    "quality": queries.quality_scores,
    "toxicity": queries.toxicity_scores,
    "packing": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = _build_parser().parse_args(argv)
    options.job(build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tripmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder of documents.parquet and the other tables"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
        return subparser

    for name, query in REPORTS.items():
        add_command(name, partial(_write_report, query), query.__doc__)
    add_command("tokenize", _tokenize, "All documents as binary token files.")
    add_command(
        "fingerprints",
        _write_fingerprints,
        "Every document's fingerprint of closed syncmers.",
    )

    extract_parser = add_command(
        "extract",
        _extract_documents,
        "Every page's main text, as a table of documents.",
    )
    extract_parser.add_argument(
        "--labelled",
        metavar="TABLE",
        help="Parquet with html and its true text; by default, the pages that mark up an article",
    )

    urls_parser = add_command(
        "urls", _classify_urls, "Whether each page is allowed or blocked by its URL."
    )
    urls_parser.add_argument(
        "--listed", metavar="FILES", help="text with one blocked URL on each line"
    )
    for verdict in (url_filter.ALLOW, url_filter.BLOCK):
        urls_parser.add_argument(
            f"--{verdict}",
            dest="rules",
            action="append",
            default=[],
            type=partial(_parse_rule, verdict),
            metavar="HOST/PATH",
            help=f"{verdict} that path on the host and its subdomains; the longest rule decides",
        )
    return parser


def _parse_rule(verdict: str, place: str) -> url_filter.UrlRule:
    host, slash, path = place.partition("/")
    if not host or host.endswith(":"):
        raise argparse.ArgumentTypeError(
            f"{place} must start with a host, without a scheme"
        )
    return url_filter.UrlRule(verdict, host.lower(), slash + path)


def _write_report(
    query: Query, spark: SparkSession, options: argparse.Namespace
) -> None:
    query(spark, options.data_dir).write.parquet(options.output)


def _tokenize(spark: SparkSession, options: argparse.Namespace) -> None:
    documents = read_table(spark, options.data_dir, "documents")
    write_token_files(documents, options.output, queries.corpus_tokenization())


def _write_fingerprints(spark: SparkSession, options: argparse.Namespace) -> None:
    documents = read_table(spark, options.data_dir, "documents")
    fingerprint = fingerprints.fingerprint(spark, documents["text"])
    documents.select("doc_id", fingerprint.alias("fingerprint")).write.parquet(
        options.output
    )


def _extract_documents(spark: SparkSession, options: argparse.Namespace) -> None:
    pages = read_table(spark, options.data_dir, "pages")
    if options.labelled:
        labelled_pages = spark.read.parquet(options.labelled)
    else:
        labelled_pages = html_extraction.sample_self_labelled_pages(pages)
    if labelled_pages.dropna(subset=["html", "text"]).isEmpty():
        raise SystemExit("no labelled page to learn from: give some with --labelled")
    text = html_extraction.extract_main_text(
        pages, html_extraction.train_extractor(labelled_pages)
    )
    documents = pages.select(
        pages["page_id"].alias("doc_id"), "url", text.alias("text")
    )
    documents.write.parquet(options.output)


def _classify_urls(spark: SparkSession, options: argparse.Namespace) -> None:
    pages = read_table(spark, options.data_dir, "pages")
    blocklist = (
        url_filter.read_url_list(spark, options.listed)
        if options.listed
        else pages.limit(0)
    )
    url_filter.classify_urls(pages, blocklist, options.rules).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
