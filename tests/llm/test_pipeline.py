"""End-to-end tests for the corpus pipeline's filtering, redaction and packing stages."""

import shutil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from dwellmap.llm.packing import TOKEN_TYPE
from dwellmap.llm.queries import TOKENIZER
from dwellmap.llm.vocabularies import vocabulary_file
from tests.helpers import frame
from tests.llm.texts import COLLIDING_COLUMN_NAMES, prose


def write_corpus(output_dir, source_dir: str, rows: list[tuple]) -> str:
    schema = pq.read_schema(f"{source_dir}/documents.parquet")
    records = [{"doc_id": doc_id, "text": text, "lang": "en"} for doc_id, text in rows]
    table = pa.Table.from_pylist(records, schema)
    for name in COLLIDING_COLUMN_NAMES:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    pq.write_table(table, output_dir / "documents.parquet")
    shutil.copyfile(f"{source_dir}/benchmark.parquet", output_dir / "benchmark.parquet")
    return str(output_dir)


def test_drops_bad_documents_and_packs_clean_documents(spark, tmp_path, realistic):
    benchmark_text = pq.read_table(f"{realistic}/benchmark.parquet")["text"][0].as_py()
    clean = {doc_id: " ".join(prose(doc_id, 100 * doc_id)) for doc_id in range(1, 9)}
    rows = [*clean.items(), (1, clean[1]), (20, clean[2]), (21, clean[3] + " and more")]
    rows += [
        (22, None),
        (23, "12345"),
        (24, f"Question: {benchmark_text}"),
        (None, "without an id"),
    ]
    # Fake password, for testing only.
    rows.append((25, "my password = hunter22, do not tell"))
    chunks = corpus_pipeline.run(
        spark, write_corpus(tmp_path, realistic, rows)
    ).collect()

    tokens_by_doc: dict = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        tokens_by_doc.setdefault(chunk.doc_id, []).extend(
            np.frombuffer(chunk.ids, TOKEN_TYPE).tolist()
        )
    tokenizer = Tokenizer.from_file(vocabulary_file(TOKENIZER))
    texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert texts == clean | {
        None: "without an id",
        25: "my password = [SECRET], do not tell",
    }


def test_redaction_updates_character_count(spark):
    # Fake token, for testing only.
    docs = frame(
        spark,
        "doc_id long, text string, n_chars long",
        [(1, "token: abcdefghijkl", 19)],
    )
    redacted = corpus_pipeline.remove_secrets(spark, docs, "")
    assert redacted.dtypes == docs.dtypes and redacted.collect() == [
        (1, "token: [SECRET]", 15)
    ]


def test_empty_corpus_returns_no_chunks(spark, tmp_path, realistic):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, realistic, [])).collect()
        == []
    )
