from collections import defaultdict
from random import Random

from pyspark.sql import functions as F

from flowtally.llm import queries
from flowtally.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    ASCII_LOWER,
    assert_matches_sql,
    assert_no_python_udfs,
    documents,
    generate_text,
    with_edge_case_rows,
)

SHARED_LINE = "A line that many documents share"
RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    def normalise(line: str) -> str:
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)

    doc_ids_by_line, result = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise(line)].add(doc_id)
    canonical_doc_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalise(line), doc_id) == doc_id
        ]
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def test_query_matches_sql(spark, sample_dir):
    assert_matches_sql(spark, queries.line_dedup, sample_dir)


def test_keep_bitmaps_are_run_length_encoded(spark):
    texts = [
        f"{SHARED_LINE}\na\nb\n {SHARED_LINE.upper()}\r\n{SHARED_LINE}\nc",
        f"a\n{SHARED_LINE}",
        f"{SHARED_LINE}\n{SHARED_LINE}",
    ]
    bitmaps = build_keep_bitmaps(documents(spark, list(enumerate(texts))))
    assert_no_python_udfs(bitmaps)
    assert_same_rows(
        bitmaps.select("doc_id", "keep_runs"), [(0, [0, 1, 2, 2]), (1, [1, 1])]
    )


def test_matches_reference_on_edge_case_rows_and_dedup_keys(spark):
    rng = Random(0)
    line_pool = [
        SHARED_LINE,
        f"\t{SHARED_LINE.lower()} ",
        "",
        "x" * 19,
        "\U0001f600" * 19,
        "y" * 20,
        "É" * 20,
        "é" * 20,
    ]
    line_pool += [f" {SHARED_LINE}", *(generate_text(seed, 6) for seed in range(150))]
    texts = [
        "\n".join(rng.choices(line_pool, [5] * 9 + [1] * 150, k=rng.randint(1, 12)))
        for _ in range(80)
    ]
    rows = with_edge_case_rows([*texts, f"{SHARED_LINE}\nshort\n" * 50_000])
    result = dedup_lines(
        documents(spark, rows, "row lines kept hash keep_runs N_LINES")
    )
    assert result.columns == [
        "doc_id",
        "text",
        "row",
        "lines",
        "kept",
        "hash",
        "keep_runs",
        "n_lines",
        "n_dropped",
    ]
    assert_no_python_udfs(result)
    assert_same_rows(result.select(*RESULT_COLUMNS), reference_line_dedup(rows))


def test_line_shared_by_all_documents_is_retained_once(spark):
    docs = spark.range(5000).select(
        F.col("id").alias("doc_id"), F.lit(SHARED_LINE).alias("text")
    )
    assert_same_rows(
        dedup_lines(docs).filter("n_dropped = 0"), [(4999, SHARED_LINE, 1, 0)]
    )


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
