from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from flowtally.llm.__main__ import main
from flowtally.llm.inputs import SCHEMAS, read_table
from flowtally.llm.tokens import TOKEN_ID_DTYPE
from flowtally.plans.reuse import materialize
from tests.helpers import add_parquet_file
from tests.llm.corpus import encode_token_ids, generate_text

BOILERPLATE_LINE = "This line is the same in many documents"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "kept"]


def write_data_folder(folder: Path, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        add_parquet_file(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {i: f"{BOILERPLATE_LINE}\n{generate_text(i, 100)}" for i in range(60)}
    near_duplicate = {60: f"{generate_text(0, 100)} more"}
    exact_duplicates = dict.fromkeys([61, 62, 63], generate_text(61, 100))
    # Synthetic low-quality documents: too short, repetitive, or symbol-heavy.
    low_quality = {
        70: None,
        71: "",
        72: "buy now " * 50,
        73: generate_text(73, 300).replace(" ", "$$$ "),
    }
    texts = clean | near_duplicate | exact_duplicates | low_quality
    rows = [
        (doc_id, text, None, "web" if doc_id % 6 else None, None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[1], (None, generate_text(99, 3000), "en", "books", 0)]
    data_dir = write_data_folder(
        tmp_path, documents=rows, labels=[(i, 1, 0) for i in range(40)]
    )

    docs = read_table(spark, data_dir, "documents").withColumn("kept", F.lit("extra"))
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, chunks = results

    assert all(list(stage_rows[0].asDict()) == COLUMNS for stage_rows in results[:-1])
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*clean, *near_duplicate, *exact_duplicates, 1, None]
    )
    assert [row.doc_id for row in line_deduped if BOILERPLATE_LINE in row.text] == [59]
    assert len(line_deduped) == len(filtered) - 2 and all(
        row.n_chars == len(row.text) for row in line_deduped
    )
    assert Counter(row.doc_id for row in doc_deduped) == Counter([*clean, 63, None])
    assert set(mixed) < set(doc_deduped) and len(set(mixed)) < len(mixed)
    token_counts = Counter(
        (chunk.doc_id, token)
        for chunk in chunks
        for token in np.frombuffer(chunk.ids, TOKEN_ID_DTYPE).tolist()
    )
    assert token_counts == Counter(
        (row.doc_id, token) for row in mixed for token in encode_token_ids(row.text, 0)
    )


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_data_folder(tmp_path, documents=[], labels=[])
        ).collect()
        == []
    )


def test_cli_runs_query(spark, tmp_path):
    main(
        [
            "line_dedup",
            write_data_folder(tmp_path, documents=[(1, "a\nb", None, None, 3)]),
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").first().n_lines == 2
