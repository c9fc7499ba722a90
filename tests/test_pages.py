"""Tests for parsing job cards from saved HTML pages. All pages, including the malformed ones, are synthetic."""

import time
import html
import random

import pytest

from hirelens import schemas
from hirelens.operators import feeds
from hirelens.plans.ingest import ingest_pages
from hirelens.sources.pages import JobCardParser, Selector
from tests.brute_force import reference_job_cards
from tests.datasets import build_card_html
from tests.support import (
    assert_same_rows,
    create_df,
    build_numbered_records,
    write_parquet_records,
    read_parquet_records,
    tuples,
)


def field(page: str, name: str = "job_title") -> list:
    return [card.get(name) for card in JobCardParser().read(page)]


def in_card(content: str) -> str:
    return f'<div class="tile job_seen_beacon">{content}</div>'


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<b>Fleet</b> Analyst", "FleetAnalyst"),
        ("\n R&amp;D&nbsp;lead&nbsp;\u3000", "R&D\xa0lead"),
        ("a <!-- b --> c", "ac"),
        ("a < b &#8364; &euro;", "a < b € €"),
        ("a<script>let b = '<i>'</script><STYLE>i{}</STYLE>c", "ac"),
        ("a <br> b <img alt='>'> c <i/> d", "abcd"),
        ("a </p> b", "ab"),
        ("<span>a<b>b", "ab"),
    ],
)
def test_text_nodes_are_decoded_stripped_and_joined(markup, text):
    assert field(build_card_html(markup) + "after") == [text]


def test_ignores_cards_in_comments_scripts_and_similar_classes():
    page = f"<!-- {build_card_html('a')} --><script>let b = '{build_card_html('b')}'</script><div class='job_seen_beacon_ad'></div>"
    assert field(page + build_card_html("c")) == ["c"]


def test_fallback_card_selector_applies_only_without_preferred_match():
    fallback_html = (
        "<DIV CLASS=jobsearch-ResultsList><div><div><A data-jk>a</A></div></div>"
    )
    fallback_html += "<p><div>no</div></p><div></div></DIV>"
    assert field(fallback_html) == ["a", None]
    assert field(fallback_html + build_card_html("b")) == ["b"]


def test_preferred_selector_takes_precedence_even_if_match_is_later_or_empty():
    page = in_card(
        "<i data-testid=company-name>a</i><span class=css-63koeb></span>"
    ) + in_card("<i data-testid=company-name>b")
    assert field(page, "company") == ["", "b"]


def test_fields_are_scoped_to_their_card():
    page = in_card("") + in_card("<ul><li>a<li>b</ul><ul><li>c</ul>") + "<ul><li>d</ul>"
    assert field(page, "description") == [None, "ab"]


def test_unclosed_elements_close_at_end_of_parent_or_page():
    assert field(
        in_card("<a data-jk=1>a") + 'b<div class="job_seen_beacon"><a data-jk=2>c<p>d'
    ) == ["a", "cd"]


def test_nested_card_fields_apply_to_inner_and_outer_cards():
    assert field(in_card(build_card_html("a"))) == ["a", "a"]


def test_handles_deeply_nested_elements():
    assert field(build_card_html("<b>" * 20_000 + "a")) == ["a"]


def test_unclosed_links_parse_in_linear_time():
    start_time = time.process_time()
    assert field("<a>" * 50_000 + build_card_html("a")) == ["a"]
    assert time.process_time() - start_time < 1


def test_keeps_cards_before_unparseable_markup():
    assert field(build_card_html("a") + "&#" + "9" * 5000 + ";<![bogus[<")[0] == "a"


def test_parser_accepts_custom_layout():
    layout = {"card": [Selector("article")], "job_title": [Selector("h1")]}
    assert JobCardParser(layout).read("<article><h1>a</h1></article>") == [
        {"job_title": "a", "href": None}
    ]


def test_parser_matches_reference_on_saved_pages(medium):
    parser = JobCardParser()
    for page in read_parquet_records(medium, "result_pages"):
        assert parser.read(page["html"] or "") == reference_job_cards(
            page["html"] or ""
        )


def test_parser_matches_reference_on_fuzzed_html():
    fragments = [
        '<div class="job_seen_beacon">',
        "<DIV class='a job_seen_beacon'/>",
        "<div class=jobsearch-ResultsList>",
        "<div>",
        "</div>",
        "</DIV >",
        '<h2 class = "jobTitle">',
        "</h2>",
        "<a href=/x/>",
        "</a>",
        '<a data-jk href="a>b&amp;c">',
        " a ",
        "b&nbsp;",
        "1 < 2 > 0",
        "&lt;b&gt;",
        "<ul>",
        "</ul>",
        "<li>",
        "<br>",
        "</p>",
        "<span class=css-63koeb>",
        "</span>",
        "<i data-testid=text-location>",
        "<!-- <ul> -->",
        "<script>a<b</script>",
        "<style>p{}</style>",
        "<styled>",
    ]
    rng, parser = random.Random(6), JobCardParser()
    for _ in range(3000):
        page = "".join(rng.choices(fragments, k=rng.randint(1, 40)))
        assert parser.read(page) == reference_job_cards(page), page


def test_truncated_tag_is_not_parsed_as_text():
    assert field('<div class="job_seen_beacon"><a data-jk=1>a<span class="b') == ["a"]


def test_extraction_resolves_urls_numbers_cards_and_drops_invalid_ones(spark):
    cards = [
        build_card_html("a", "/view?x=1&amp;y=2", "€20.50 an hour"),
        build_card_html(" ", "/untitled"),
        build_card_html("b", "https://ads.example/1"),
        build_card_html("c", "/c", "€50,000 p.a."),
        build_card_html("d", ""),
        build_card_html("e"),
    ]
    pages_df = create_df(
        spark,
        schemas.RESULT_PAGES,
        build_numbered_records("page_id", "html", ["".join(cards), None, ""]),
    )
    assert tuples(
        feeds.extract_job_cards(pages_df), "card_no", "job_title", "url", "salary_max"
    ) == [
        (1, "a", "https://board.example/view?x=1&y=2", 42640.0),
        (3, "b", "https://ads.example/1", None),
        (5, "d", None, None),
        (6, "e", None, None),
    ]
    lenient_df = feeds.cards_to_listings(
        feeds.parse_pages(pages_df), keep_unreadable_pay=True
    )
    assert tuples(lenient_df.filter("card_no = 4"), "salary_text", "salary_min") == [
        ("€50,000 p.a.", None)
    ]


def test_extraction_tolerates_invalid_utf8(spark):
    pages_df = spark.sql(
        "SELECT 1L AS page_id, concat(:page, CAST(X'FF' AS STRING)) AS html",
        {"page": build_card_html("a")},
    )
    assert tuples(feeds.extract_job_cards(pages_df), "job_title") == [("a",)]


def test_listings_round_trip_through_html(spark, tmp_path):
    rng = random.Random(3)
    templates = {
        "job_title": [
            '<h2 class="x jobTitle"><a><span>%s</span></a></h2>',
            "<H3><A data-jk=7>%s</A></H3>",
        ],
        "company": [
            '<span class="css-63koeb">%s</span>',
            "<i data-testid='company-name'>%s</i>",
        ],
        "location": [
            '<div class="css-1p0sjhy k">\n %s&nbsp;</div>',
            "<p data-testid=text-location>%s</p>",
        ],
        "description": ['<div class="css-9446fg"><p>%s</div>', "<ul><li>%s</ul>"],
    }
    values = ['R&D "lead"', "<b>not bold</b>", "Bänk 🧭", "it's 5 > 4"]
    expected, pages = [], []
    for page_id in range(1, 31):
        cards = [
            {
                name: rng.choice(values)
                for name in templates
                if name == "job_title" or rng.random() < 0.7
            }
            for _ in range(page_id % 6)
        ]
        expected += [
            (page_id, card_no, *map(fields.get, templates))
            for card_no, fields in enumerate(cards, 1)
        ]
        rendered_cards = [
            "".join(
                rng.choice(templates[n]) % html.escape(v) for n, v in fields.items()
            )
            for fields in cards
        ]
        pages.append("".join(map(in_card, rendered_cards)))

    pages_path = write_parquet_records(
        tmp_path / "pages.parquet",
        schemas.RESULT_PAGES,
        build_numbered_records("page_id", "html", pages),
    )
    result = ingest_pages(spark, pages_path, str(tmp_path / "raw"))
    assert_same_rows(result.rows.select("page_id", "card_no", *templates), expected)
    assert (
        result.figures["pages_without_cards"],
        result.figures["listings_written"],
    ) == (5, len(expected))
    assert tuples(result.rows.select("seniority", "date_posted").distinct()) == [
        (None, None)
    ]


def test_ingest_skips_write_when_no_listings_are_found(spark, tmp_path):
    pages_path = write_parquet_records(
        tmp_path / "pages.parquet",
        schemas.RESULT_PAGES,
        build_numbered_records("page_id", "html", [None, build_card_html("")]),
    )
    result = ingest_pages(spark, pages_path, str(tmp_path / "raw"))
    assert result.rows.isEmpty() and result.figures["pages_without_cards"] == 1
    assert not (tmp_path / "raw").exists()
