import pytest

import corpus_pipeline
from arbortally.llm.queries import PSEUDONYM_SECRET_CONF
from tests.llm.support import collect_sorted_by_id, documents, generate_text
from tests.support import session_settings

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text("item", 30)
# Fake card number, for testing only.
CARD_NUMBER = "4111111111111111"


def write_tables(spark, data_dir, rows):
    full_rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text, lang in rows
    ]
    docs = documents(
        spark, full_rows, "accepted", "contaminated", "n_card", "row", schema=SCHEMA
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = documents(
        spark, [(1, BENCHMARK_ITEM)], schema="item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_pipeline_applies_every_stage(spark, tmp_path, library_tokenizer, monkeypatch):
    clean_rows = [(n, generate_text(n, 150), "aa") for n in range(20)] + [
        (20, generate_text(20, 30_000), None)
    ]
    dropped_rows = [
        (30, None, "aa"),
        (31, "", "aa"),
        (32, generate_text(0, 50, "cc"), None),
        clean_rows[0],
    ]
    dropped_rows += [
        (33, generate_text(1, 149), "aa"),
        (34, f"{generate_text(34, 80)} {BENCHMARK_ITEM}", "aa"),
    ]
    pii_row = (None, f"{generate_text(40, 50)} {CARD_NUMBER}", "aa")
    docs = write_tables(spark, tmp_path, [*clean_rows, *dropped_rows, pii_row])

    def with_schema_check(stage):
        def wrapper(spark, input_df, data_dir):
            assert input_df.dtypes == docs.dtypes
            return stage(spark, input_df, data_dir)

        return wrapper

    stages = [
        (name, with_schema_check(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    actual = collect_sorted_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    *unchanged, pseudonymised = [
        (row.doc_id, library_tokenizer.decode(row.token_ids)) for row in actual
    ]
    assert unchanged == [row[:2] for row in clean_rows]
    assert (
        pseudonymised[1][:-16] == generate_text(40, 50) + " "
        and CARD_NUMBER not in pseudonymised[1]
    )
    assert all(row.round_trips for row in actual)


def test_cli_requires_secret_and_reports_each_stage(
    spark, tmp_path, monkeypatch, capsys
):
    write_tables(spark, tmp_path, [(1, "ka lo", "aa"), (2, None, None)])
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    argv = [str(tmp_path), f"{tmp_path}/out"]
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv, spark)
    # Dummy secret, for testing only.
    with session_settings(spark, {PSEUDONYM_SECRET_CONF: "test"}):
        corpus_pipeline.main(argv, spark)
    assert f"bpe: 2 rows in {tmp_path}/out/" in capsys.readouterr().out


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
