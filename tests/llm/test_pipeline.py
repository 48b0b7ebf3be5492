import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    replace_random_words,
    read_sample_documents,
    read_sample_rows,
)
from tripmart.workspace import materialize


def collect_ids_by_stage(spark, documents_df, data_dir: str) -> dict[str, set]:
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = materialize(stage(spark, documents_df, data_dir))
        assert name == "packing" or result_df.columns == documents_df.columns
        documents_df, ids_by_stage[name] = result_df, {
            row.doc_id for row in result_df.select("doc_id").collect()
        }
    return ids_by_stage


def test_each_stage_removes_only_its_injected_bad_documents(spark, samples):
    data_dir = f"{samples}/sf0.01"
    texts = dict(read_sample_documents(data_dir))
    benchmark_text = read_sample_rows(data_dir, "benchmark")[0]["text"]
    high_quality_ids = [
        row["doc_id"]
        for row in read_sample_rows(data_dir, "labels")
        if row["quality"] > row["toxic"]
    ]
    # Reverse the word order so these texts match no benchmark item. The insults are synthetic.
    long_texts = dict.fromkeys(
        texts[doc_id] for doc_id in high_quality_ids if len(texts[doc_id]) > 3000
    )
    clean_texts = [" ".join(reversed(text.split())) for text in long_texts][:8]
    injected_by_stage = {
        "toxicity": [(100, f"{clean_texts.pop()} stupid idiot worthless trash moron")],
        "quality": [(101, clean_texts.pop().upper().replace(" ", "!! "))],
        "near_duplicates": [
            (102, clean_texts[0]),
            (103, replace_random_words(clean_texts[1], 1, 3)),
        ],
        "decontamination": [(104, f"{clean_texts.pop()} {benchmark_text}")],
        "packing": [],
    }
    rows = [
        *enumerate(clean_texts),
        *(row for injected_rows in injected_by_stage.values() for row in injected_rows),
    ]
    ids_by_stage = collect_ids_by_stage(
        spark, make_documents_df(spark, [*rows, *EDGE_CASE_DOCUMENTS]), data_dir
    )
    remaining_ids = {doc_id for doc_id, _ in rows}
    edge_case_ids = {doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS}
    assert list(ids_by_stage) == list(injected_by_stage)
    for name, injected_rows in injected_by_stage.items():
        remaining_ids -= {doc_id for doc_id, _ in injected_rows}
        assert ids_by_stage[name] - edge_case_ids == remaining_ids, name


def test_all_stages_handle_empty_input(spark, samples):
    ids_by_stage = collect_ids_by_stage(
        spark, make_documents_df(spark, []), f"{samples}/sf0.001"
    )
    assert not any(ids_by_stage.values())


def test_cli_fully_packs_all_sequences_except_last(
    spark, samples, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", f"{samples}/sf0.001", f"{tmp_path}/out"]
    )
    corpus_pipeline.main()
    sequences = spark.read.parquet(f"{tmp_path}/out").orderBy("sequence_id").collect()
    assert {row.n_tokens for row in sequences[:-1]} == {4096}
    assert {len(row.ids) for row in sequences} == {4 * 4096}
    assert (
        100 < len({piece.doc_id for row in sequences for piece in row.boundaries}) < 180
    )
