"""Tests for URL rule matching, and for template inference on synthetic sites with known labels."""

import re

import pytest
from pyspark.sql.functions import col

from casetrends.llm import queries
from casetrends.llm.url_filter import is_junk_page, classify_urls
from casetrends.sources.tables import literal_table
from tests.llm.corpus import random_text, with_clashing_columns
from tests.support import final_plan

RULE_CASES = {
    "http://A.Example.ORG/es/1?x=/y": (
        "a.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/15#top": (
        "example.org",
        "/en/15",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?u=/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "://com/de/\n/x://b.org/": ("com", "/de/\n/x://b.org/", "com/de/", "block"),
    "ftp://É.com/fr/": ("É.com", "/fr/", "com/fr/", "allow"),
    "http://deep.net" + "/a" * 50_000: ("deep.net", "/a" * 50_000, None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
# Synthetic site sections: URL pattern -> (cycled page labels, expected template, expected verdict).
SECTIONS = {
    "shop.net/item/{n}": ([False] * 9 + [True], "/?/#", "allow"),
    "shop.net/help/{n}": ([False], "/?/#", "allow"),
    "blog.net/tag/{word}": ([True, True, None], "/tag/?", "block"),
    "blog.net/post/{word}": ([False, None], "/post/?", "allow"),
    "blog.net/new/{word}": ([None], "/new/?", "allow"),
    "other.net/tag/{word}": ([False], "/tag/?", "allow"),
    "mixed.net/p-{n}.html": ([True, False], "/p-#.html", "allow"),
    "unsure.net/{n}": ([True] * 2 + [None] * 38, "/#", "allow"),
    "ruled.org/{n}": ([True], "/#", "allow"),
    **{
        f"world.net/{language}/{section}/{{n}}": (
            [is_bad] * 4 + [None] * 36,
            f"/?/{section}/#",
            verdict,
        )
        for language in ("en", "fr", "it", "pt")
        for section, is_bad, verdict in (
            ("ads", True, "block"),
            ("news", False, "allow"),
        )
    },
}
PAGES_PER_SECTION = 40


def _make_pages(spark, rows):
    pages_df = literal_table(spark, rows, "page_id bigint, url string, bad boolean")
    return with_clashing_columns(pages_df)


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(page_id, url, None) for page_id, url in enumerate(RULE_CASES)]
    for page_id, (pattern, (labels, _, _)) in enumerate(SECTIONS.items(), 100):
        for n in range(PAGES_PER_SECTION):
            url = f"https://{pattern}".format(
                n=n, word=random_text(n, 2).replace(" ", "-")
            )
            rows.append((page_id, url, labels[n % len(labels)]))
    rows += [(None, "http://twice.net/", None)] * 2
    return classify_urls(_make_pages(spark, rows), col("bad"), queries.URL_RULES)


def test_longest_matching_rule_takes_precedence(judged):
    result_df = judged.where("page_id < 100").orderBy("page_id")
    assert result_df.select("host", "path", "rule", "verdict").collect() == list(
        RULE_CASES.values()
    )
    assert judged.where("page_id IS NULL").count() == 2


def test_merges_similar_paths_and_blocks_only_high_purity_templates(judged):
    result_df = (
        judged.where("page_id >= 100").groupBy("page_id", "template", "verdict").count()
    )
    assert sorted(result_df.collect()) == [
        (page_id, template, verdict, PAGES_PER_SECTION)
        for page_id, (_, template, verdict) in enumerate(SECTIONS.values(), 100)
    ]
    assert judged.where("host = 'unsure.net'").first().purity == pytest.approx(
        (2 + 0.6) / (2 + 3)
    )


def test_junk_detection_uses_visible_text(spark):
    text = random_text(1, 20)
    expected = {
        f"<p>{text.replace(' ', ' &amp; ', 3)}</p><script>{'a && b || ' * 50}</script>": False,
        f"<p>{text.replace(' ', '&nbsp;&#233;')}</p>": False,
        f"<p>{text.replace(' ', '### ')}</p>": True,
        f"<p>{text.replace(' ', '&amp;&amp; ')}</p>": True,
        f"<!-- {text} --><a title='{text}'>Hi</a>": True,
        "<script" * 50_000: True,
        "": True,
        None: None,
    }
    pages_df = literal_table(spark, [(html,) for html in expected], "html string")
    assert (
        dict(pages_df.select("html", is_junk_page(pages_df.html)).collect()) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(_make_pages(spark, []), col("bad")).collect() == []


def test_query_classifies_every_page_without_python_udfs(spark, small_dir):
    result_df = queries.url_verdicts(spark, small_dir)
    assert (
        result_df.count()
        == queries.read_corpus_table(spark, small_dir, "pages").count()
    )
    assert not re.search("Python|Pandas|Arrow", final_plan(result_df))
