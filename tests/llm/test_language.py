import zlib

import pytest

from flowtally.llm import queries
from flowtally.llm.language import fit_dictionaries, identify_language
from tests.helpers import collect_dicts, make_df, read_input
from tests.llm.corpus import documents, generate_text

LABELLED_SCHEMA = "lang string, text string"
# Two synthetic languages with disjoint alphabets.
ALPHABETS = {"xa": "aktm", "xb": "oéрл"}


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_text(seed, 400, alphabet))
        for lang, alphabet in ALPHABETS.items()
        for seed in range(10)
    ]
    return make_df(
        spark,
        [*rows, (None, "unlabelled"), ("xc", None), ("xc", "123")],
        LABELLED_SCHEMA,
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_input(sample_dir, "documents")}
    rows = collect_dicts(queries.language_predictions(spark, sample_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_dictionaries_are_bounded_and_invariant_to_duplicates_and_partitioning(
    labelled,
):
    dictionaries = fit_dictionaries(labelled, passages=8)
    assert (
        list(fit_dictionaries(labelled)) == ["xb", "xa"]
        and max(map(len, dictionaries.values())) <= 8 * 512
    )
    assert (
        fit_dictionaries(labelled.union(labelled).repartition(5), passages=8)
        == dictionaries
    )
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_dictionaries(labelled, max_languages=1)


def test_handles_edge_cases_and_long_mixed_language_text(spark, labelled):
    xa_text, xb_text = (
        generate_text(99, n_words, alphabet)
        for n_words, alphabet in zip([3000, 100_000], ALPHABETS.values())
    )
    expected = {
        None: "und",
        "": "und",
        "12 \U0001f600 ²!": "und",
        xa_text.upper(): "xa",
        f"{xa_text} {xb_text}": "xb",
    }
    docs = documents(
        spark, [(None, text) for text in expected] * 2, "guess result margin"
    )
    rows = identify_language(docs, fit_dictionaries(labelled)).collect()
    assert len(rows) == 10 and all(
        row.language == row.best_lang == expected[row.text] for row in rows
    )
    assert all((row.margin == 0) == (row.language == "und") for row in rows)


def test_language_is_undetermined_on_tie(spark):
    text = generate_text(0, 50)
    row = identify_language(
        documents(spark, [(1, text)]), {"xb": text.encode(), "xa": text.encode()}
    ).first()
    assert (row.best_lang, row.margin, row.language) == ("xb", 0, "und")


def test_handles_empty_input(spark):
    assert fit_dictionaries(make_df(spark, [], LABELLED_SCHEMA)) == {}
    assert (
        identify_language(documents(spark, [(1, "words")]), {}).first().language
        == "und"
    )
    assert identify_language(documents(spark, []), {"xa": b"ak"}).collect() == []
