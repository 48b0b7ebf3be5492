"""Tests for running the jobs from the CLI and recovering from executor loss between steps."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tests.llm.support import to_sorted_tuples
from tests.test_lost_executors import simulate_executor_loss
from tripmart.llm import queries
from tripmart.llm.__main__ import main
from tripmart.llm.fingerprints import fingerprint
from tripmart.llm.html_extraction import extract_declared_text
from tripmart.llm.tables import read_table
from tripmart.llm.token_files import read_token_files
from tripmart.sources.tables import create_small_dataframe


def write_pages(spark, data_dir, rows) -> None:
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    pages_df.write.parquet(f"{data_dir}/pages.parquet")


def test_cli_writes_report_or_token_files(spark, samples, tmp_path):
    main(["contamination", f"{samples}/sf0.001", f"{tmp_path}/report"])
    main(["tokenize", f"{samples}/sf0.001", f"{tmp_path}/tokens"])
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert (
        report_df.count() == read_token_files(spark, f"{tmp_path}/tokens").count() > 0
    )


def test_extract_output_is_valid_input_for_downstream_job(spark, samples, tmp_path):
    main(["extract", f"{samples}/sf0.001", f"{tmp_path}/documents.parquet"])
    main(["fingerprints", str(tmp_path), f"{tmp_path}/prints"])
    pages_df = read_table(spark, f"{samples}/sf0.001", "pages")
    documents_df = read_table(spark, str(tmp_path), "documents")
    assert to_sorted_tuples(documents_df) == to_sorted_tuples(
        pages_df.select("page_id", "url", extract_declared_text(pages_df))
    )
    expected_df = documents_df.select(
        "doc_id", fingerprint(spark, documents_df["text"])
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/prints")
    ) == to_sorted_tuples(expected_df)


def test_extract_requires_labelled_data_for_pages_without_article_markup(
    spark, tmp_path
):
    # Synthetic test page.
    html = "<div><a href=x>Home</a></div><div><p>The only sentence.</div>"
    write_pages(spark, tmp_path, [(1, None, html), (2, None, None)])
    command = ["extract", str(tmp_path), f"{tmp_path}/texts"]
    with pytest.raises(SystemExit, match="--labelled"):
        main(command)
    labelled_df = create_small_dataframe(
        spark, [(html, "The only sentence.")], "html string, text string"
    )
    labelled_df.write.parquet(f"{tmp_path}/labelled")
    main([*command, "--labelled", f"{tmp_path}/labelled"])
    extracted_df = spark.read.parquet(f"{tmp_path}/texts").select("doc_id", "text")
    assert to_sorted_tuples(extracted_df) == [(1, "The only sentence."), (2, "")]


def test_cli_classifies_urls_by_blocklist_file_and_rules(spark, tmp_path):
    # Synthetic test URLs.
    urls = [
        "https://a.test/x",
        "https://www.b.test/y/",
        "http://c.test",
        "http://c.test/ok/1",
        None,
    ]
    write_pages(
        spark, tmp_path, [(page_id, url, "") for page_id, url in enumerate(urls)]
    )
    (tmp_path / "list.txt").write_text(
        "# a comment\n\nhttp://a.test/x\r\n  b.test/y  # another\n"
    )

    def get_blocked_ids(output_name: str, *options: str) -> list[tuple]:
        main(["urls", str(tmp_path), f"{tmp_path}/{output_name}", *options])
        verdicts_df = spark.read.parquet(f"{tmp_path}/{output_name}")
        return to_sorted_tuples(
            verdicts_df.where("verdict = 'block'").select("page_id")
        )

    assert get_blocked_ids("by_list", "--listed", f"{tmp_path}/list.txt") == [
        (0,),
        (1,),
    ]
    assert get_blocked_ids(
        "by_rules", "--block", "C.test", "--allow", "c.test/ok/"
    ) == [(2,)]
    with pytest.raises(SystemExit):
        get_blocked_ids("refused", "--block", "http://c.test")


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.packed_pieces,
        queries.token_file_contents,
    ],
)
def test_executor_loss_before_each_write_and_read_preserves_results(
    spark, samples, monkeypatch, query
):
    expected = to_sorted_tuples(query(spark, f"{samples}/sf0.001"))
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args):
        simulate_executor_loss(spark)
        original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result_df = query(spark, f"{samples}/sf0.001")
    for _ in range(2):
        simulate_executor_loss(spark)
        assert to_sorted_tuples(result_df) == expected
