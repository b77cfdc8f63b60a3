"""Compare queries over stored HTML with plain Python reference implementations that assume the sample pages' layout."""

import html
import itertools
import json
import re
from collections import defaultdict

import pytest

from tamis.functions.html import find_all, parse_html
from tamis.plans.web import queries
from tamis.sources.tables import read_table
from tests.support import assert_rows_equal, data_dir, great_circle_km


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.1")


@pytest.fixture(scope="module")
def stored(spark, folder):
    """Return the successful responses grouped by kind, oldest first."""
    rows = read_table(spark, folder, "web_fetches").filter("status = 200").collect()
    rows.sort(key=lambda row: (row.kind, row.fetched_at, row.fetch_id))
    return {
        kind: list(group)
        for kind, group in itertools.groupby(rows, key=lambda row: row.kind)
    }


def _text(markup):
    return " ".join(html.unescape(re.sub("<[^>]*>", "", markup)).split())


def _parse_first_match(pattern, text, parser=_text):
    match = re.search(pattern, text or "", re.DOTALL)
    return parser(match[1]) if match else None


def _extract_body(page):
    return (page.body or "").partition("<body>")[2]


def _parse_json(response, expected_type):
    try:
        value = json.loads(response.body or "")
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def _parse_table(page):
    rows = (
        _parse_first_match("<tbody>(.*?)</tbody>", _extract_body(page), str) or ""
    ).split("<tr>")[1:]
    return [[_text(cell) for cell in row.split("<td>")[1:]] for row in rows]


def _parse_beer_page(page):
    markup = _extract_body(page)
    steps = re.findall('<div class="step( active)?">', markup)
    price = _parse_first_match('<span class="price(?: now)?">(.*?)</span>', markup)
    return (
        _parse_first_match("<h1>(.*?)</h1>", markup),
        _parse_first_match(
            r"^€ ?(\d+[,.]\d+)$", price, lambda amount: float(amount.replace(",", "."))
        ),
        _parse_first_match(r"<dt>Contenu</dt>\s*<dd>(\d+) ?cl</dd>", markup, int),
        _parse_first_match(r'data-percent="(\d+)"', markup, int),
        100 * steps.index(" active") / len(steps) if " active" in steps else None,
    )


def test_beer_details(spark, folder, stored):
    expected = [
        (page.fetch_id, page.url, *_parse_beer_page(page)) for page in stored["beer"]
    ]
    assert_rows_equal(queries.beer_details(spark, folder), expected)


def test_beer_lists(spark, folder, stored):
    details_by_url = {
        page.url: (page.fetch_id, *_parse_beer_page(page)) for page in stored["beer"]
    }
    expected = []
    for response in stored["beer_list"]:
        for item_no, item in enumerate(
            (_parse_json(response, dict) or {}).get("items", []), 1
        ):
            path = item.get("contentReference")
            url = None if path is None else queries.SHOP_URL + path
            expected.append(
                (response.fetch_id, item_no, url, *details_by_url.get(url, [None] * 6))
            )
    assert_rows_equal(queries.beer_list_resolve(spark, folder), expected)


def test_pricing_plans(spark, folder, stored):
    expected = []
    for page in stored["pricing"]:
        for plan_no, plan in enumerate(
            re.split('pricing-table[ "]', _extract_body(page))[1:], 1
        ):
            features = [*map(_text, re.findall("<li>(.*?)</li>", plan)), *[None] * 5]
            title = _parse_first_match("<h2>(.*?)</h2>", plan)
            price = _parse_first_match(
                r"(\S+)", _parse_first_match('price">(.*?)</span>', plan)
            )
            quotas = _parse_first_match(r"(\S+)", features[3]), _parse_first_match(
                r"^(\d+) ", features[4], int
            )
            expected.append((page.fetch_id, plan_no, title, price, *quotas))
    assert_rows_equal(queries.pricing_plans(spark, folder), expected)


def test_table_cells(spark, folder, stored):
    expected = [
        (page.fetch_id, page.kind, row_no, col_no, cell)
        for page in stored["cities"] + stored["contributors"]
        for row_no, row in enumerate(_parse_table(page), 1)
        for col_no, cell in enumerate(row, 1)
    ]
    assert_rows_equal(queries.html_table_cells(spark, folder), expected)


def test_contributor_ranking(spark, folder, stored):
    repos_by_url = {
        r.url: repos
        for r in stored["repos"]
        if (repos := _parse_json(r, list)) is not None
    }
    stars = defaultdict(list)
    for url, repos in repos_by_url.items():
        stars[url.split("/")[4]] += [
            repo.get("stargazers_count") or 0 for repo in repos
        ]

    def mean_stars(handle):
        return sum(stars[handle]) / max(len(stars[handle]), 1)

    expected = []
    for page in stored["contributors"]:
        names = dict(
            row[0].partition(" ")[::2] for row in _parse_table(page) if row and row[0]
        )
        for rank, handle in enumerate(sorted(names, key=mean_stars, reverse=True), 1):
            name = names[handle].strip("()")
            expected.append(
                (
                    page.fetch_id,
                    handle,
                    name,
                    len(stars[handle]),
                    mean_stars(handle),
                    rank,
                )
            )
    assert_rows_equal(queries.rank_contributors(spark, folder), expected)


def test_town_distances(spark, folder, stored):
    places_df = read_table(spark, folder, "places").filter(
        "abs(lat) <= 90 AND abs(lon) <= 180"
    )
    places_by_population = sorted(
        places_df.fillna(-1).collect(), key=lambda p: (p.population, -p.place_id)
    )
    coordinates = {place.name: (place.lat, place.lon) for place in places_by_population}
    all_pairs, closest_pairs = [], []
    for page in stored["cities"]:
        names = {
            row[1].partition("[")[0].strip()
            for row in _parse_table(page)[1:11]
            if len(row) > 1
        }
        pairs = [
            (page.fetch_id, a, b, great_circle_km(*coordinates[a], *coordinates[b]))
            for a, b in itertools.combinations(sorted(names & coordinates.keys()), 2)
        ]
        all_pairs += pairs
        closest_pairs += sorted(pairs, key=lambda pair: pair[-1])[:1]
    assert_rows_equal(queries.city_distances(spark, folder), all_pairs)
    assert_rows_equal(queries.closest_cities(spark, folder), closest_pairs)


def _compute_hop_distances(graph, start):
    distances = {start: 0}
    for depth in (1, 2, 3):
        distances = {
            neighbor: depth for node in distances for neighbor in graph.get(node, ())
        } | distances
    return distances


def test_links_and_distances(spark, folder, stored):
    base_url = queries.WIKI_URL
    target = queries.TARGET_PAGE
    graph = {}
    for page in stored["wiki"]:
        hrefs = [
            anchor.get("href") or "" for anchor in find_all(parse_html(page.body), "a")
        ]
        resolved_hrefs = [
            base_url + href if re.fullmatch("/wiki/[^:]*", href) else href
            for href in hrefs
        ]
        graph[page.url] = {
            href for href in resolved_hrefs if href.startswith(f"{base_url}/wiki/")
        }

    assert_rows_equal(
        queries.wiki_links(spark, folder),
        [(src, dst) for src in graph for dst in graph[src]],
    )
    assert_rows_equal(
        queries.link_distance_to_target(spark, folder),
        [(page, _compute_hop_distances(graph, page).get(target)) for page in graph],
    )
    distances = _compute_hop_distances(graph, queries.START_PAGES[0])
    assert_rows_equal(
        queries.link_reach_from_start(spark, folder),
        [
            (page, hops, page in graph, page == target)
            for page, hops in distances.items()
        ],
    )
