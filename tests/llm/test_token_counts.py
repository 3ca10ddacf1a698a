"""Token counts equal the library's own encoding of whole texts."""

from __future__ import annotations

import os

import sentencepiece

from quarry.llm.token_counts import count_tokens, document_token_counts

MODEL = "piece_bpe_32k.model"

# made up for the test
TEXTS = [
    None, "", " ", "   ", "a", " a", "a ", "a  b", "  a   b  ", "a\nb", "\n\n", "a \n b", "▁", "a▁▁b", "</s> <s>[INST]",
    "tab\tand\x00null", "Ünïcode 漢字 かな 🙂🙂 é", "x" * 5000, "word " * 3000, "a b 　 c", "1234567890 12.5%",
]


def test_counts_equal_the_whole_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    rows = [(i, t, i) for i, t in enumerate(TEXTS * 2)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n long"), path, frequent=8).collect()
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    assert {r.doc_id: r.n_tokens for r in got} == {i: len(own.encode(t or "")) for i, t, _ in rows}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert count_tokens(empty, os.path.join(os.environ["TOKENIZER_DIR"], MODEL)).count() == 0


def test_stored_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    own = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = document_token_counts(spark, folder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got} == {
        i: (len((t or "").encode()), n := len(own.encode(t or "")), n > 4096) for i, t in texts.items()
    }
