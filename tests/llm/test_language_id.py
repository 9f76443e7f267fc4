"""Test language identification: held-out accuracy and the effect of each signal."""

import pytest

from matwarden.llm.language_id import (
    extract_document_signals,
    identify_languages,
    filter_by_language,
    extract_page_signals,
)
from matwarden.llm.language_model import LanguageModel
from matwarden.llm.queries import read_corpus_table
from tests.llm.made_up_texts import documents, table, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side

# Two synthetic languages with real language codes, and a word that is equally common in both.
GERMAN = "schwung krach " * 20
FRENCH = "oiseaux belle " * 20
EITHER = "tim"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, GERMAN + EITHER, "de"),
        (2, FRENCH + EITHER, "FR-ca"),
        (3, "x"),
        (4, None, "it"),
    ]
    return LanguageModel.fit(with_conflicting_columns(documents(spark, rows)))


def predict_languages(spark, model, rows, **kwargs):
    signals = table(
        spark, rows, name="string", text="string", declared="string", host="string"
    )
    result = identify_languages(signals, model, **kwargs)
    return {
        name: language if kept else None
        for name, language, _, kept in collect_rows(result)
    }


def test_accuracy_on_held_out_documents(spark, corpus):
    docs = read_corpus_table(spark, corpus, "documents")
    trained_model = LanguageModel.fit(docs.filter("doc_id % 2 = 0"))
    result = identify_languages(
        extract_document_signals(docs.filter("doc_id % 2 = 1")), trained_model
    )
    rows = collect_rows(result.join(docs, "doc_id"), "language", "lang", "kept")
    assert (
        sum(predicted == label and kept for predicted, label, kept in rows)
        >= 0.98 * len(rows)
        > 0
    )


def test_each_signal_resolves_ambiguous_text(spark, model):
    background = [
        *[(None, GERMAN, "de", "www.a.example")] * 30,
        *[(None, FRENCH, "fr", "fr.a.example")] * 20,
        *[(None, FRENCH, "fr", "www.b.example")] * 30,
        *[(None, GERMAN, "de", f"site{i}.test") for i in range(20)],
    ]
    cases = {
        ("nothing", EITHER, None, None): None,
        ("declared de", EITHER, "de-AT", None): "de",
        ("declared fr", EITHER, "FR", ""): "fr",
        ("host", EITHER, None, "www.a.example"): "de",
        ("host against its domain", EITHER, None, "fr.a.example"): "fr",
        ("domain", EITHER, None, "new.b.example"): "fr",
        ("learnt suffix", EITHER, None, "new.test"): "de",
        ("country suffix", EITHER, None, "made-up.fr"): "fr",
        ("clear text against all else", FRENCH, "de", "www.a.example"): "fr",
    }
    predictions = predict_languages(spark, model, [*background, *cases])
    assert {case: predictions[case[0]] for case in cases} == cases


def test_ignores_language_tag_declared_by_every_page(spark, model):
    background = [(None, text, "de", None) for text in (GERMAN, FRENCH) * 100]
    assert (
        predict_languages(spark, model, [*background, ("it", EITHER, "de", None)])["it"]
        is None
    )


def test_document_is_excluded_from_its_own_host_prior(spark, model):
    rows = [
        ("lone host", "tim bel", None, "a.test"),
        ("no host", "tim bel", None, None),
    ]
    signals = table(
        spark, rows, name="string", text="string", declared="string", host="string"
    )
    (first,), (second,) = collect_rows(identify_languages(signals, model), "confidence")
    assert first == pytest.approx(second)


def test_edge_case_rows_are_filtered_independently(spark, model):
    accepted = [(1, GERMAN), (1, GERMAN), (None, GERMAN.upper()), (2, GERMAN * 5000)]
    rejected = [
        (1, FRENCH),
        (None, None),
        (3, ""),
        (4, "12 + 3"),
        (5, "язык " * 50),
        (6, EITHER),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*accepted, *rejected, *[(7, FRENCH)] * 3])
    )
    result = filter_by_language(docs, model, wanted=["de"])
    assert model.languages == ("de", "fr") and result.dtypes == docs.dtypes
    assert_same_rows(collect_rows(result, "doc_id", "text"), accepted)


def test_extracts_page_signals(spark):
    html = "<HTML dir=ltr lang='pt-BR'><script>a='</p>'</script><!-- <b> -->um&nbsp;<b>dois<style>x"
    rows = [(1, "http://me@WWW.Example.org:80/x", html), (2, None, None)]
    pages = table(spark, rows, page_id="int64", url="string", html="string")
    actual = [
        (n, text.split(), *rest)
        for n, text, *rest in collect_rows(extract_page_signals(pages))
    ]
    assert sorted(actual) == [
        (1, ["um", "dois"], "pt-BR", "www.example.org"),
        (2, [], "", ""),
    ]


def test_empty_input(spark, model):
    assert filter_by_language(documents(spark, []), model).isEmpty()


def test_empty_training_set(spark):
    empty_model = LanguageModel.fit(documents(spark, []))
    assert predict_languages(
        spark, empty_model, [("it", GERMAN, "de", "made-up.de")]
    ) == {"it": None}
