"""Test the filtered containment join against brute-force scoring of every block-template pair."""

import random
import re

import pytest

from matwarden.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from matwarden.llm.license_scan import CONTAINMENT_THRESHOLD, scan_licenses
from tests.llm.made_up_texts import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.side_by_side


def tokenize_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_scan(text, templates, threshold):
    words = tokenize_words(text)
    mentions = [
        (start, label)
        for label, phrase in LICENSE_PHRASES
        for phrase_words in [tokenize_words(phrase)]
        for start in range(len(words))
        if words[start : start + len(phrase_words)] == phrase_words
    ]
    template_sets = [
        (label, set(tokenize_words(template))) for label, template in templates
    ]
    stride = max(len(tokenize_words(template)) for _, template in templates)
    notices = {
        (start, start + len(block) - 1, label, containment)
        for start in range(0, max(1, len(words) - stride), stride)
        for block in [words[start : start + 2 * stride]]
        for label, template_words in template_sets
        if (
            containment := len(template_words.intersection(block)) / len(template_words)
        )
        >= threshold
    }
    return len(words), sorted(mentions), sorted(notices)


def collect_as_tuples(df):
    return [
        (
            doc_id,
            n_words,
            *([tuple(match.values()) for match in matches] for matches in match_lists),
        )
        for doc_id, n_words, *match_lists in collect_rows(df)
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)]

    def random_text(length):
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 41)], k=length)
        )

    templates = [(f"t{i % 20}", random_text(rng.randrange(3, 16))) for i in range(30)]
    rows = [(doc_id, random_text(rng.randrange(120))) for doc_id in range(150)]
    result = scan_licenses(documents(spark, rows), templates, threshold=threshold)
    expected = [
        (doc_id, *reference_scan(text, templates, threshold)) for doc_id, text in rows
    ]
    assert_same_rows(collect_as_tuples(result), expected)


def test_edge_case_rows_and_repeated_mentions(spark):
    texts = [
        "CC BY, cc-by and CC\nby",
        "mit_license MİT license",
        "apache licensé",
        "license mit",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    result = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (doc_id, *reference_scan(text, LICENSE_TEMPLATES, CONTAINMENT_THRESHOLD))
        for doc_id, text in rows
    ]
    assert_same_rows(collect_as_tuples(result), expected)


def test_detects_reworded_and_wrapped_notice_at_any_offset(spark):
    rng = random.Random(2)
    notice = (
        dict(LICENSE_TEMPLATES)["bsd"]
        .replace("permitted", "allowed")
        .replace(", ", ",\n * ")
    )
    rows = [
        (n, f"{generate_text(rng, n)} {notice} {generate_text(rng, n % 7)}")
        for n in range(70)
    ]
    label_rows = collect_rows(scan_licenses(documents(spark, rows)), "notices.label")
    assert [set(labels) for (labels,) in label_rows] == [{"bsd"}] * 70


def test_detects_one_line_gpl_notice(spark):
    line = "This work is licensed under the GNU General Public License, version 3."
    result = scan_licenses(documents(spark, [(1, line)]))
    ((labels, scores),) = collect_rows(result, "notices.label", "notices.containment")
    assert list(zip(labels, scores)) == [("gpl", 1.0)]


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), [("blank", "...")])
