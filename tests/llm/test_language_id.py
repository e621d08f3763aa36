"""Tests for language identification, using synthetic languages, pages and hosts."""

import pytest
from pyspark.sql import functions as F

from layerflow.llm import markup
from layerflow.llm.language_id import LanguageIdentifier
from layerflow.llm.language_profiles import LanguageProfiles
from tests.llm.corpus import documents, generate_text
from tests.support import create_df, rows

SYLLABLES = {"de": "sch ein ung ber ö lo", "fr": "eau que ment é oi lo"}
SHARED_SYLLABLE = "lo"
PAGE_SCHEMA = "doc_id long, text string, site string, tag string"
EVIDENCE_COLUMNS = "text", "site", "tag"


def generate_language_text(language, seed, num_words=40):
    return generate_text(seed, num_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def identifier(spark):
    labeled_docs = [
        (n, generate_language_text(lang, n), lang)
        for n, lang in enumerate(["de", "fr"] * 40)
    ]
    edge_cases = [
        (None, "x", "xx"),
        (200, "y", None),
        (201, None, "de"),
        (202, "123", "zz"),
        labeled_docs[0],
    ]
    training_df = documents(
        spark, [*labeled_docs, *edge_cases], "doc_id long, text string, lang string"
    )
    return LanguageIdentifier(LanguageProfiles.train(training_df))


@pytest.fixture(scope="module")
def verdicts(spark, identifier):
    sites = [("de", "www.one.example", "de"), ("fr", "www.two.example", "fr")] * 30
    sites += [("fr", "fr.one.example", "xx")] * 12 + [
        ("de", "de.two.example", None)
    ] * 12
    unambiguous_pages = [
        (100 + n, generate_language_text(lang, 100 + n), *metadata)
        for n, (lang, *metadata) in enumerate(sites)
    ]
    cases = {
        "host": (SHARED_SYLLABLE, "www.one.example", None),
        "host against its domain": (SHARED_SYLLABLE, "fr.one.example", None),
        "new host of a domain": (SHARED_SYLLABLE, "new.two.example", None),
        "suffix": (SHARED_SYLLABLE, "example.de", None),
        "tag": (SHARED_SYLLABLE, None, "fr"),
        "tag that is used for another language": (SHARED_SYLLABLE, None, "xx"),
        "text against all else": (
            generate_language_text("de", 1, 20_000),
            "www.two.example",
            "fr",
        ),
        "nothing": (SHARED_SYLLABLE, None, None),
        "null": (None, "www.one.example", "de"),
        "no letters": ("12 + 3", "www.one.example", "de"),
        "other script": ("это совсем другой язык", "www.one.example", "de"),
    }
    pages_df = documents(
        spark,
        [*unambiguous_pages, *((n, *c) for n, c in enumerate(cases.values()))],
        PAGE_SCHEMA,
    )
    predictions = rows(
        identifier.identify(pages_df, "doc_id", *map(F.col, EVIDENCE_COLUMNS))
    )
    assert [row[1::2] for row in predictions[len(cases) :]] == [
        (lang, True) for lang, *_ in sites
    ]
    return dict(zip(cases, predictions))


@pytest.mark.parametrize(
    ("case", "language"),
    [
        ("host", "de"),
        ("host against its domain", "fr"),
        ("new host of a domain", "fr"),
        ("suffix", "de"),
        ("tag", "fr"),
        ("tag that is used for another language", "fr"),
        ("text against all else", "de"),
        ("null", "und"),
        ("no letters", "und"),
        ("other script", "und"),
    ],
)
def test_each_evidence_type_can_determine_language(verdicts, case, language):
    assert verdicts[case][1] == language and 0.6 < verdicts[case][2] <= 1


def test_ambiguous_text_is_not_accepted(verdicts):
    assert verdicts["nothing"][2:] == (pytest.approx(0.5, abs=0.1), False)


def test_keep_accepted_handles_null_and_duplicate_ids(spark, identifier):
    valid_pages = [
        (None, generate_language_text("de", 1), None, None),
        *[(1, generate_language_text("fr", 2), "a", None)] * 2,
    ]
    pages_df = documents(
        spark,
        [*valid_pages, (None, "", None, None), (1, "???", "a", None)],
        PAGE_SCHEMA,
    )
    accepted_df = identifier.keep_accepted(
        pages_df, "doc_id", F.col("text"), host=F.col("site")
    )
    assert accepted_df.schema.names == pages_df.schema.names
    assert rows(accepted_df, "doc_id", *EVIDENCE_COLUMNS) == valid_pages


def test_empty_training_set_yields_undetermined_language(spark):
    untrained = LanguageIdentifier(
        LanguageProfiles.train(documents(spark, [], PAGE_SCHEMA), "tag")
    )
    predictions_df = untrained.identify(
        documents(spark, [(1, "a")]), "doc_id", F.col("text")
    )
    assert rows(predictions_df) == [(1, "und", 1.0, False)]


def test_extracts_visible_text_and_declared_language_from_html(spark):
    expected = {
        '<HTML id=a LANG="De-AT"><script>"</p>x"</script>a<!-- <b> -->b &amp; c': (
            "a b c",
            "de",
        ),
        "<html xml:lang=fr>1 < 2<style>never closed": ("1 < 2", "fr"),
        '<meta content="es" http-equiv="Content-Language"><p lang="en">a': ("a", "es"),
        '<html lang="english">': ("", None),
    }
    pages_df = create_df(spark, zip(expected), "html string")
    html_col = F.col("html")
    actual = pages_df.select(
        markup.extract_visible_text(html_col),
        markup.extract_declared_language(html_col),
    ).collect()
    assert [(" ".join(text.split()), tag) for text, tag in actual] == list(
        expected.values()
    )


def test_extracts_host_from_url(spark):
    expected = {
        "HTTP://u@A.Example.:80/x y": "a.example",
        "//b.example?c": "b.example",
        "x": None,
    }
    hosts_df = create_df(spark, zip(expected), "url string").select(
        markup.extract_host(F.col("url"))
    )
    assert [host for (host,) in hosts_df.collect()] == list(expected.values())
