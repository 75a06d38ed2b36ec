"""End-to-end tests for the five pipeline stages on the sample corpus with synthetic test cases added."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from skytally.llm import jobs
from tests.llm.corpus import make_corpus_table, generate_text
from tests.support import get_data_dir, records

FOOTER = "This line stands under every page of the planted site"


def write_corpus(data_dir, documents, labels):
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(labels, data_dir / "labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_unaffected_data(
    spark, tmp_path, monkeypatch
):
    documents, labels = (
        pq.read_table(f"{get_data_dir('sf0.01')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    cases = {
        "clean": generate_text("clean", 3000),
        "toxic": f"{generate_text('toxic', 30)} you stupid worthless idiot, pathetic moron, disgusting loser",
        "original": generate_text("copied", 300),
        "near copy": f"{generate_text('copied', 300)} and more",
        "private": f"{generate_text('private', 40)} ada@example.org",
        **{f"page {i}": f"{generate_text(i, 40)}\n{FOOTER}" for i in range(5)},
        "null": None,
        "empty": "",
    }
    doc_ids = dict(zip(cases, range(10**6, 2 * 10**6)))
    documents = pa.concat_tables(
        [documents, make_corpus_table(cases.values(), doc_id=list(doc_ids.values()))]
    )
    for name in ("score", "n_lines", "original", "n_entities"):
        documents = documents.append_column(name, pa.repeat("own", len(documents)))

    def with_input_checks(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.columns == documents.column_names
            assert docs.filter(
                (length("text") != col("n_chars")) | (col("original") != "own")
            ).isEmpty()
            return stage(spark, docs, sf_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, with_input_checks(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    pieces = records(
        corpus_pipeline.run(spark, write_corpus(tmp_path, documents, labels)).orderBy(
            "start"
        )
    )
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(jobs.BYTE_PAIR_FILE))
    token_buffers = {
        name: b"".join(
            piece["ids"] for piece in pieces if piece["doc_id"] == doc_ids[name]
        )
        for name in cases
    }
    texts = {
        name: tokenizer.decode(np.frombuffer(buffer, "<u4")[:-1].tolist())
        for name, buffer in token_buffers.items()
        if buffer
    }

    assert cases.keys() - texts.keys() == {"toxic", "near copy", "empty"}
    assert all(
        texts[name] == (cases[name] or "")
        for name in ("clean", "original", "page 4", "null")
    )
    assert [texts[f"page {i}"] for i in range(4)] == [
        generate_text(i, 40) for i in range(4)
    ]
    prefix, _, email = texts["private"].rpartition(" ")
    assert (
        prefix == generate_text("private", 40)
        and "@" in email
        and email != "ada@example.org"
    )


def test_empty_input(spark, tmp_path):
    labels = pa.table(
        {"doc_id": pa.array([], pa.int64()), "toxic": pa.array([], pa.int32())}
    )
    assert corpus_pipeline.run(
        spark, write_corpus(tmp_path, make_corpus_table([]), labels)
    ).isEmpty()
