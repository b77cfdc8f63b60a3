"""Tests for cleaning contacts, products, departments and listings. All people are fictional."""

import datetime

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from tamis.plans.census import departments
from tamis.plans.listings import preparation
from tamis.plans.people import contacts
from tamis.plans.products import cleaning
from tamis.plans.products.queries import product_ingredient_flags
from tamis.sources.tables import create_literal_df
from tests.support import (
    assert_rows_equal,
    data_dir,
    evaluate_expression,
    make_lookup_table,
    make_raw_table,
)

CONTACTS_CSV = """\
id,first_name,last_name,email address,gender,age,money,lon,lat,phone,registration,\
inactive,last_seen,address,preference
1
2,Ana,Roy, ana@mail.example ,Female,old,"€10,00",2.0,48.0,0639980001,2018/11/01,false,,\
"Ys, Avalon",soup
3,Ana,Roy,ana+2@mail.example,F,30,$1,2.0,48.0,0639980002,2019/01/01,false,,"Ys, Avalon",fish
4,Bo,,Ana@mail.example,n/a,41,£3,9.0,9.0,0199000003,never,true,1541030401,Nowhere,cake
5,Cy,Li,cy@mail.example,Male,7,$2.50,2.0,48.0,01.99.00,,,,,
"""


def test_cleans_and_validates_contacts_from_csv(spark, tmp_path):
    (tmp_path / "contacts.csv").write_text(CONTACTS_CSV)
    cleaned_df = contacts.clean_contacts(
        contacts.read_contact_files(spark, str(tmp_path))
    )
    assert_rows_equal(
        cleaned_df.select(
            "row_no", "full_name", "email", "gender", "age", "money_usd", "preference"
        ),
        [
            (2, "Ana Roy", "ana@mail.example", "F", None, 11.0, "soup"),
            (4, None, "Ana@mail.example", "n/a", 41.0, None, "cake"),
            (5, "Cy Li", "cy@mail.example", "M", 7.0, 2.5, None),
        ],
    )
    places_df = make_raw_table(
        spark, "places", [{"place_id": 1, "country": "Avalon", "lat": 48.1, "lon": 2.0}]
    )
    validated_df = contacts.validate_contacts(
        cleaned_df, places_df, as_of=datetime.date(2019, 11, 1)
    )
    assert_rows_equal(
        validated_df.select(
            "row_no", "is_mobile", "inactive", "located_country", "country_ok"
        ),
        [(2, True, True, "Avalon", True), (4, False, False, None, False)],
    )


def test_contact_with_multiline_address_is_parsed_as_one_record(spark, tmp_path):
    (tmp_path / "contacts.csv").write_text(
        CONTACTS_CSV.replace('"Ys, ', '"1 Quay\nYs, ')
    )
    cleaned_df = contacts.clean_contacts(
        contacts.read_contact_files(spark, str(tmp_path))
    )
    expected = [(2, "Avalon", "soup"), (4, None, "cake"), (5, None, None)]
    assert_rows_equal(cleaned_df.select("row_no", "country", "preference"), expected)


def test_writes_all_flags_for_5000_ingredients(spark, tmp_path):
    expected = {
        row_no: {f"i{k}" for k in range(row_no, 5000, 7)} for row_no in range(7)
    } | {7: set()}
    rows = [
        (row_no, " ".join(sorted(ingredients)))
        for row_no, ingredients in expected.items()
    ]
    cleaned_df = create_literal_df(
        spark, rows, "row_no bigint, ingredients string"
    ).coalesce(1)
    cleaning.write_ingredient_flags(cleaned_df, f"{tmp_path}/out")
    actual = {row_no: set() for row_no in expected}
    for flags_path in tmp_path.glob("out/flags_*"):
        for row in pq.read_table(flags_path).to_pylist():
            ingredients = actual[row.pop("row_no")]
            ingredients |= {
                name.removeprefix("has_") for name, is_set in row.items() if is_set
            }
    assert actual == expected
    long_format_rows = [
        (row_no, name)
        for row_no, ingredients in expected.items()
        for name in ingredients
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/ingredients"), long_format_rows
    )


def test_cleans_products_from_csv(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        "product;price;ip_address;infos\n"
        "stated; 8  USD ;10.0.0.1;Ingredients: Mayonnaise, egg and egg\n"
        "inferred;30;10.0.0.1;\n"
        "unpriced;cheap usd;;may contain egg\n"
        "dropped;5;10.0.0.9;milk\n"
    )
    ip_block = {"ip_start": 167772160, "ip_end": 167772165}
    cleaned_df = cleaning.clean_products(
        cleaning.read_product_files(spark, str(tmp_path)),
        make_raw_table(
            spark,
            "places",
            [{"place_id": 1, "country_code": "NA", "ip_blocks": [ip_block, None]}],
        ),
        cleaning.load_country_currencies(
            make_lookup_table(spark, currencies=["NA;NAD,ZAR"])
        ),
        create_literal_df(
            spark, [("USD", 2.0), ("NAD", 15.0)], "currency string, per_eur double"
        ),
    )
    wide_df = cleaning.with_ingredient_flags(cleaned_df)
    assert wide_df.columns[-2:] == ["has_egg", "has_mayonnaise"]
    assert_rows_equal(
        wide_df,
        [
            (1, "stated", "USD", 4.0, "egg mayonnaise", True, True),
            (2, "inferred", "NAD", 2.0, "", False, False),
            (3, "unpriced", "usd", None, "egg", True, False),
        ],
    )


def test_department_codes_from_csv_are_preserved_as_strings(spark, tmp_path):
    (tmp_path / "communes.csv").write_text(
        "id;commune;dept;region;variable;value\n"
        "1;A;01;84;Population municipale;90\n1;A;01;84;Population totale;100\n"
        "2;B;2A;84;Population totale;300\n3;C;1;84;Population totale;999\n"
    )
    (tmp_path / "areas.csv").write_text(
        "code;name;km2\n01;First;50\n01;Again;1\n2A;Island;0\n"
    )
    header_mapping = {"commune_id": "id", "dept_code": "dept", "region_code": "region"}
    header_mapping |= {"code_insee": "code", "nom": "name", "surf_km2": "km2"}
    read_options = {"separator": ";", "headings": header_mapping}
    communes_df = departments.read_commune_files(
        spark, f"{tmp_path}/communes.csv", **read_options
    )
    areas_df = departments.read_area_files(
        spark, f"{tmp_path}/areas.csv", **read_options
    )
    assert_rows_equal(
        departments.with_departments(communes_df, areas_df).select(
            "value", "dept_name", "surf_km2"
        ),
        [
            (90, "First", 50.0),
            (100, "First", 50.0),
            (300, "Island", 0.0),
            (999, None, None),
        ],
    )
    assert_rows_equal(
        departments.build_department_report(communes_df, areas_df),
        [
            ("01", "84", "First", 90, 100, 90.0, 25.0, 2.0),
            ("2A", "84", "Island", None, 300, None, 75.0, None),
        ],
    )


def test_score_class_lower_bounds_are_inclusive(spark):
    scores = [100.0, 99.0, 97.5, 95.0, 90.0, 75.0, 74.9]
    assert evaluate_expression(
        spark, preparation.score_class(col("x")), scores, "double"
    ) == [0, 0, 1, 2, 3, 4, 5]


def test_price_cutoff_includes_free_listings_and_excludes_unscored(spark):
    score_fields = dict.fromkeys(preparation.ASPECT_SCORE_COLUMNS, "10") | {
        preparation.RATING_COLUMN: "100"
    }
    listings = [
        {**score_fields, "id": i, "price": f"${i}.00", "number_of_reviews": "2"}
        for i in range(20)
    ]
    listings += [
        {**score_fields, "id": 50 + i, "price": "$1,000", "number_of_reviews": "0.5"}
        for i in range(9)
    ]
    prepared_df = preparation.prepare_listings(
        make_raw_table(spark, "listings", listings)
    )
    assert_rows_equal(
        prepared_df.select(
            "id", "weekly_price", "accommodates", "text", "amenities", "mean_score"
        ),
        [(i, 7.0 * i, 2, "   ", "", 100.0) for i in range(1, 18)],
    )


def test_sample_product_flags_match_ingredients(spark):
    wide_df = product_ingredient_flags(spark, data_dir("sf0.001"))
    flag_columns = [name for name in wide_df.columns if name.startswith("has_")]
    assert flag_columns
    for row in wide_df.collect():
        assert [
            name.removeprefix("has_") for name in flag_columns if row[name]
        ] == row.ingredients.split()
