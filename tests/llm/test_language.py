"""Tests for language identification: individual signals and accuracy on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costweave.llm import queries
from costweave.llm.language import LanguageHints, fit_language_model, identify_languages
from costweave.llm.tables import read_corpus_table
from costweave.llm.web import declared_language, page_language_hints, visible_text
from tests.llm.corpora import to_multiset, generate_text, with_conflicting_columns

LANGUAGE_SYLLABLES = {
    "de": ("sch", "ung", "keit", "ü", "na"),
    "fr": ("eau", "oi", "é", "que", "na"),
}
SCHEMA = "doc_id long, url string, declared string, text string"


def generate_language_text(language, seed, n_words=40):
    return generate_text(seed, n_words, LANGUAGE_SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_language_text(language, i))
        for language in LANGUAGE_SYLLABLES
        for i in range(50)
    ]
    rows += [(None, "xyz"), ("de", None), ("it", "123")]
    return fit_language_model(spark.createDataFrame(rows, "lang string, text string"))


def test_each_hint_resolves_ambiguous_text(spark, model):
    rows = [
        (
            None,
            f"http://www.{language}-site.com/{i}",
            None,
            generate_language_text(language, i),
        )
        for language in LANGUAGE_SYLLABLES
        for i in range(40)
    ]
    rows += [
        (1, "http://www.de-site.com/", None, "na"),
        (2, "http://new.fr-site.com/", None, "na"),
        (3, None, "fr", "na"),
        (4, "http://unknown.at/", None, "na"),
        (5, "http://www.de-site.com/", "de", generate_language_text("fr", 5)),
        (6, None, None, "na"),
    ]
    hints = page_language_hints("url", F.col("declared"))
    predictions = identify_languages(
        spark.createDataFrame(rows, SCHEMA), model, hints, 0.7
    )
    *with_hints, no_hints = predictions.filter("doc_id > 0").orderBy("doc_id").collect()
    assert [row.language for row in with_hints if row.kept] == [
        "de",
        "fr",
        "fr",
        "de",
        "fr",
    ]
    text_confidence = model.likelihoods(pa.array(["na"])).max()
    assert not no_hints.kept and no_hints.confidence == pytest.approx(
        text_confidence, abs=0.01
    )


def test_host_priors_match_reference_calculation(spark, model):
    texts = [generate_language_text("de" if i % 4 else "fr", i, 1) for i in range(60)]
    domains = np.arange(60) % 2
    hosts = np.arange(60) % 6
    rows = list(zip(range(60), domains.tolist(), hosts.tolist(), texts))
    docs = spark.createDataFrame(
        rows, "doc_id long, domain long, host long, text string"
    )
    predictions = identify_languages(
        docs, model, LanguageHints([F.col("domain"), F.col("host")]), smoothing=3
    )

    likelihoods = model.likelihoods(pa.array(texts))
    for row in predictions.collect():
        prior = (likelihoods.sum(axis=0) + 1) / (len(likelihoods) + 3)
        for level in (domains, hosts):
            leave_one_out = (
                likelihoods[level == level[row.doc_id]].sum(axis=0)
                - likelihoods[row.doc_id]
            )
            prior = (leave_one_out + 3 * prior) / (leave_one_out.sum() + 3)
        posterior = prior * likelihoods[row.doc_id]
        assert row.confidence == pytest.approx(posterior.max() / posterior.sum())


def test_discounts_language_declared_on_every_page(spark, model):
    rows = [
        (None, None, "fr", generate_language_text(language, i))
        for language in LANGUAGE_SYLLABLES
        for i in range(200)
    ]
    docs = spark.createDataFrame([*rows, (1, None, "fr", "na")], SCHEMA)
    predictions = identify_languages(
        docs, model, LanguageHints(declared=F.col("declared"))
    )
    assert predictions.filter("doc_id = 1").first().confidence < 0.55


def test_handles_edge_cases_unknown_languages_and_conflicting_columns(spark, model):
    texts = [
        None,
        "",
        "12 + 3",
        "совсем другой язык",
        generate_language_text("de", 1, 200_000),
        generate_language_text("fr", 2),
    ] * 2
    docs = spark.createDataFrame([(None, None, None, text) for text in texts], SCHEMA)
    docs = with_conflicting_columns(docs, "row", "own", "lane", "language")
    predictions = identify_languages(
        docs, model, page_language_hints(), accepted=["de"]
    )
    assert to_multiset(predictions.select("language", "kept", "lane.was")) == {
        ("und", False, "lane"): 8,
        ("de", True, "lane"): 2,
        ("fr", False, "lane"): 2,
    }
    empty_df = docs.withColumn("lang", F.lit("de")).limit(0)
    assert (
        identify_languages(
            empty_df, fit_language_model(empty_df), page_language_hints()
        ).count()
        == 0
    )


def test_parses_html_and_urls(spark):
    rows = [
        (
            "HTTP://me@A.b.Shop.co.uk:80/x",
            "<HTML a LANG='pt-BR'><script>'</p>'</script>um<!-- x",
        ),
        ("//example.fr.", '<meta content="fr" http-equiv="Content-Language">un&amp;'),
        ("no address", "1 < 2"),
        (None, None),
    ]
    hints = page_language_hints()
    text = F.trim(visible_text("html"))
    columns = [*hints.hosts, hints.suffix, declared_language("html"), text]
    assert to_multiset(
        spark.createDataFrame(rows, "url string, html string").select(columns)
    ) == to_multiset(
        [
            ("shop.co.uk", "a.b.shop.co.uk", "uk", "pt", "um"),
            ("example.fr", "example.fr", "fr", "fr", "un"),
            (None, None, None, None, "1 < 2"),
            (None,) * 5,
        ]
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_folder):
    docs = read_corpus_table(spark, sample_folder, "documents")
    model = fit_language_model(docs.filter("doc_id % 2 = 0"), docs_per_language=40)
    predictions = identify_languages(docs.filter("doc_id % 2 = 1"), model).collect()
    assert (
        np.mean([row.kept and row.language == row.lang for row in predictions]) > 0.98
    )


def test_report_covers_documents_and_pages(spark, sample_folder):
    report = queries.corpus_languages(spark, sample_folder).collect()
    pages = [row for row in report if row.page_id is not None]
    assert (len(report), len(pages)) == (1250, 250)
    assert np.mean([row.language == row.declared_language for row in pages]) > 0.97
