"""End-to-end tests that each pipeline stage's changes propagate to the final token IDs."""

from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from shoptide.llm.queries import PIECE_MODEL
from shoptide.llm.tokenizer import resolve_tokenizer_path
from shoptide.sinks.tables import materialize
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def test_filtering_redaction_and_upsampling_propagate_to_output(spark):
    clean_texts = [
        generate_text(seed, 60, ["en", "de"][seed % 2]) for seed in range(40)
    ]
    # This credential is made up for the test.
    text_with_secret = f"{generate_text(99, 60)} password=3f9a1c07be52d8e641 end"
    texts = [*clean_texts, text_with_secret, clean_texts[0].upper(), None, "12345"]
    raw_df = documents(
        spark, texts, lang=["en", "de"] * 20 + [None] * 4, source=["a", "b"] * 22
    )
    df = with_conflicting_columns(
        raw_df.withColumn("n_chars", length("text").cast("bigint"))
    )

    expected_dtypes, ids_by_stage = df.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == expected_dtypes
        df = materialize(stage(spark, df, ""), name)
        ids_by_stage.append(sorted(row["doc_id"] for row in df.collect()))
    assert ids_by_stage[:3] == [list(range(42)), list(range(41)), list(range(41))]
    assert ids_by_stage[3] == ids_by_stage[4]
    assert all(ids_by_stage[3].count(doc_id) == 2 for doc_id in range(0, 41, 2))
    assert len(ids_by_stage[3]) in (61, 62)

    expected = [*clean_texts, f"{generate_text(99, 60)} password=[REDACTED] end"]
    processor = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    for row in df.collect():
        assert processor.decode(row["piece_ids"]) == expected[row["doc_id"]]


def test_empty_input_returns_empty_result(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
