"""Tests for extraction from stored HTTP responses. All pages are synthetic; many are deliberately malformed."""

import datetime
import itertools
import json

from hypothesis import given
from hypothesis import strategies as st

from tamis.functions.html import parse_html, extract_text
from tamis.plans.web import lists, responses, shops, wiki
from tests.support import (
    assert_rows_equal,
    great_circle_km,
    get_physical_plan,
    make_raw_table,
)

BASE_URL = "https://wiki.example"


def make_fetch_record(kind, body, url="u", day=1, status=200):
    fetched_at = datetime.datetime(2019, 9, day)
    return {
        "kind": kind,
        "body": body,
        "url": url,
        "fetched_at": fetched_at,
        "status": status,
    }


def store(spark, *records):
    return make_raw_table(
        spark,
        "web_fetches",
        [{"fetch_id": n, **record} for n, record in enumerate(records, 1)],
    )


def make_table_html(*rows):
    return (
        "<table><tbody>"
        + "".join(f"<tr><td>{'<td>'.join(row)}" for row in rows)
        + "</table>"
    )


@given(
    st.lists(
        st.sampled_from(
            '<td> </tr> <table> </p> <li> <![x <!-- <script> &# < > " a </'.split()
        )
    )
)
def test_parse_html_accepts_arbitrary_markup(fragments):
    assert extract_text(parse_html("".join(fragments))) is not None


def test_unterminated_comment_hides_remaining_markup():
    assert (
        extract_text(parse_html("shown &amp<!-- <b>x</b> <h1>hidden</h1>")) == "shown &"
    )


def test_table_cells(spark):
    page = """<script>"<tbody><tr><td>no"</script><table><thead><tr><td>head<TBODY>
        <tr><th>only a heading
        <tr><th>1<td> a&nbsp;&amp;\n<b>b</b><!-- <td>no --><td><td><table><tr><td>inner</table>!
        <tr><td>x<style>p {}</style></div></tbody><tbody><tr><td>second body</table>"""
    fetches_df = store(
        spark,
        make_fetch_record("cities", page),
        make_fetch_record("cities", "<table><tr><td>x"),
        make_fetch_record("cities", None),
    )
    assert_rows_equal(
        lists.extract_list_cells(fetches_df, "cities").drop("fetch_id", "kind"),
        [(2, 1, "a & b"), (2, 2, ""), (2, 3, "inner!"), (3, 1, "x")],
    )


def test_pricing_plans(spark):
    page = """<h2>Not a plan</h2><div class="pricing-tables">
        <DIV class='best pricing-table'>
          <div class=pricing-table-header><h2> Solo &amp; co </h2></div>
          <span class="pricing-table-price">\n $5 <small>a month</small></span>
          <ul class="pricing-table-list"><li>a<li>b<li>c<li><b>1GB</b> storage
            <li>1 database</ul></DIV>
        <div class="pricing-table"><h2>Outside the header</h2>
          <ul class="pricing-table-list"><li><li><li><li><li>Unlimited databases</ul></div></div>"""
    fetches_df = store(
        spark,
        make_fetch_record("pricing", page),
        make_fetch_record("pricing", page, status=404),
    )
    assert_rows_equal(
        shops.extract_plans(fetches_df),
        [(1, 1, "Solo & co", "$5", "1GB", 1), (1, 2, None, None, None, None)],
    )


BEER_PAGE_HTML = """<h1>Pale <em>Ale</em></h1><span class="price-note">net</span>
    <span class="now price">€&nbsp;2,29</span>
    <dl><dt>Style<dd>50cl<dt> Contenu <dd>33 cl</dl><div class="stars" data-percent=70></div>
    <div class="active"></div>
    <div class="ebc"><div></div><div><div class="a active"></div></div><div></div></div>"""


def test_beer_details(spark):
    incomplete_page = '<h1> </h1><dt>Contenu</dt><div class="stars" data-percent></div><div class="ebc"></div>'
    beers_df = shops.extract_beers(
        store(
            spark,
            *(
                make_fetch_record("beer", body)
                for body in (BEER_PAGE_HTML, incomplete_page, None)
            ),
        )
    )
    null_row = (None,) * 5
    assert_rows_equal(
        beers_df.select(*shops.BEER_COLUMNS),
        [("Pale Ale", 2.29, 33, 70, 50.0), null_row, null_row],
    )


def test_list_items_resolve_to_latest_detail_page(spark):
    items = [
        {"contentReference": "/p/a"},
        {"contentReference": 7},
        None,
        {"contentReference": "/p/b"},
    ]
    listing_json = json.dumps({"items": items})
    fetches_df = store(
        spark,
        make_fetch_record("beer", "<h1>Same second</h1>", "s/p/a", day=9),
        make_fetch_record("beer", BEER_PAGE_HTML, "s/p/a", day=9),
        make_fetch_record("beer", "<h1>Old</h1>", "s/p/a"),
        *(
            make_fetch_record("beer_list", body)
            for body in (
                listing_json,
                listing_json[:-1],
                '{"items": 3}',
                f"[{listing_json}]",
            )
        ),
    )
    assert_rows_equal(
        shops.resolve_beer_lists(fetches_df, "s").select(
            "item_no", "url", "detail_fetch_id", "name"
        ),
        [
            (1, "s/p/a", 2, "Pale Ale"),
            (2, None, None, None),
            (3, None, None, None),
            (4, "s/p/b", None, None),
        ],
    )


def test_contributors_are_ranked_by_mean_stars(spark, either_join):
    page = make_table_html(
        ["zed (First)"], ["amy"], [""], ["Bob (B (the) B)"], ["zed (Last)"], ["bob"]
    )
    url = "h/users/Bob/repos?page="
    fetches_df = store(
        spark,
        make_fetch_record("contributors", page),
        make_fetch_record("repos", '[{"stargazers_count": 99}]', f"{url}1"),
        make_fetch_record(
            "repos",
            '[{"stargazers_count": 9}, {"stargazers_count": null}]',
            f"{url}1",
            day=2,
        ),
        make_fetch_record("repos", '[{"stargazers_count": 1}, ', f"{url}1", day=3),
        make_fetch_record("repos", '{"message": "slow down"}', f"{url}1", day=4),
        make_fetch_record("repos", "[{}]", f"{url}2"),
        make_fetch_record("repos", '[{"stargazers_count": 5}]', f"{url}last"),
        make_fetch_record("repos", "[]", "h/users/amy/repos?page=1"),
    )
    assert_rows_equal(
        lists.build_contributor_ranking(fetches_df, "h").drop("fetch_id"),
        [
            ("Bob", "B the B", 3, 3.0, 1),
            ("zed", "Last", 0, 0.0, 2),
            ("amy", "", 0, 0.0, 3),
            ("bob", "", 0, 0.0, 4),
        ],
    )


def test_distances_between_listed_towns(spark):
    coordinates = {"Zed": (0.0, 179.5), "Éze": (0.0, -179.5), "Aix": (10.0, 0.0)}
    places = [(name, *lat_lon, 5) for name, lat_lon in coordinates.items()]
    places += [
        ("Aix", 50.0, 0.0, None),
        ("Aix", 95.0, 0.0, 9),
        ("Aix", 1.0, 1.0, 5),
        ("Late", 0.0, 0.0, 1),
    ]
    columns = ("place_id", "name", "lat", "lon", "population")
    places_df = make_raw_table(
        spark,
        "places",
        [
            dict(zip(columns, (place_id, *place)))
            for place_id, place in enumerate(places)
        ],
    )
    names = ["Late", "Zed [a]", "Éze", "Unknown", "Aix", "Aix", "Late"]
    fetches_df = store(
        spark,
        make_fetch_record("cities", make_table_html(*(["#", name] for name in names))),
    )
    assert_rows_equal(
        lists.compute_town_distances(fetches_df, places_df, n_towns=5),
        [
            (1, a, b, great_circle_km(*coordinates[a], *coordinates[b]))
            for a, b in itertools.combinations(sorted(coordinates), 2)
        ],
    )


def test_rates_keep_latest_valid_quote(spark):
    bodies = [
        '{"rates": {"USD": 1.1, "GBP": 0.9, "CHF": 1, "JPY": 120, "EUR": 2}}',
        '{"rates": {"USD": 5, "USD": 1.2, "GBP": 0, "CHF": "7", "usd": 3e0, "X": {"a": 1}}}',
        '{"rates": {"USD": 9, "GBP": 9',
        '{"rates": [1]}',
    ]
    fetches_df = store(
        spark,
        *(
            make_fetch_record("rates", body, day=day)
            for day, body in enumerate(bodies, 1)
        ),
    )
    assert_rows_equal(
        responses.get_latest_rates(fetches_df),
        [
            ("EUR", 1.0, None),
            ("USD", 1.2, 2),
            ("usd", 3.0, 2),
            ("GBP", 0.9, 1),
            ("CHF", 1.0, 1),
            ("JPY", 120.0, 1),
        ],
    )


def test_weather_readings(spark):
    body = r"""{
        "Twïce": {"metadata": {"country": "old"}}, "message": "{}", "Gone": {}, "Gone": 3,
        "Twïce": {"metadata": {"country": "NA"}, "weather_list": [
            {"main": {"temp": 289}, "dt_txt": "later"},
            {"main": {"temp": 270.5}, "dt_txt": "earlier"}]},
        "Cold": {"weather_list": [{"main": {"temp": 1, "temp": 273.15}}, {"main": {"temp": "5"}}]},
        "Bare": {"weather_list": []}}"""
    fetches_df = store(
        spark,
        make_fetch_record("weather", body),
        make_fetch_record("weather", body + "}"),
    )
    assert_rows_equal(
        responses.get_first_readings(fetches_df),
        [
            (1, "Twïce", "NA", "later", 15.85),
            (1, "Cold", None, None, 0.0),
            (1, "Bare", None, None, None),
        ],
    )
    assert_rows_equal(
        responses.rank_by_last_reading(fetches_df),
        [(1, "Bare", None, 1), (1, "Cold", None, 2), (1, "Twïce", 270.5, 3)],
    )


def test_extracts_links_from_latest_page_version(spark):
    page = f"""<A HREF="/wiki/Upper"><a href=/wiki/Bare/>
        <a class=x href='/wiki/R&amp;D'><a href="/wiki/R&D">
        <a title="a > b href='/wiki/No'" data-href="/wiki/No"
           href = "/wiki/Late#top" href="/wiki/No">
        <a href="{BASE_URL}/wiki/Talk:Kept"><a href="/wiki/Talk:No"><a href="/wiki/Talk&colon;No">
        <a href="&#47;wiki/Coded"><a href="/wiki/Q?a=1&copy=2">
        <a href=" /wiki/No"><a name=top><a href>
        <link href="/wiki/No"><area href="/wiki/No"><p title="<a href='/wiki/No'>"> it's 1 < 2
        <!-- <a href="/wiki/No"> --><SCRIPT>"<a href='/wiki/No'>"</script ><a\nhref="/wiki/Upper">
        <a href="/wiki/End"><style><a href="/wiki/No">"""
    fetches_df = store(
        spark,
        make_fetch_record("wiki", page, "new", day=2),
        make_fetch_record("wiki", '<a href="/wiki/No">', "new"),
        make_fetch_record("wiki", '<a href="/wiki/No">', "emptied"),
        make_fetch_record("wiki", None, "emptied"),
    )
    titles = [
        "Upper",
        "Bare/",
        "R&D",
        "Late#top",
        "Talk:Kept",
        "Coded",
        "Q?a=1&copy=2",
        "End",
    ]
    links_df = wiki.extract_article_links(fetches_df, BASE_URL)
    assert get_physical_plan(links_df).count("Exchange") == 1
    assert_rows_equal(
        links_df, [("new", f"{BASE_URL}/wiki/{title}") for title in titles]
    )


def test_link_extraction_handles_tags_with_many_attributes(spark):
    attributes = ' x="1"' * 50_000
    fetches_df = store(
        spark,
        make_fetch_record(
            "wiki", f'<p{attributes}><a{attributes} href="/wiki/A"{attributes}>'
        ),
    )
    assert_rows_equal(
        wiki.extract_article_links(fetches_df, BASE_URL), [("u", f"{BASE_URL}/wiki/A")]
    )
