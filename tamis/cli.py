"""Run the tamis jobs from the command line."""

from __future__ import annotations

import argparse
import datetime
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tamis import plans
from tamis.operators.text import top_k_words
from tamis.plans.census.departments import (
    build_department_report,
    read_area_files,
    read_commune_files,
)
from tamis.plans.health import regions
from tamis.plans.health.claims import ingest_claims, read_claim_files, read_claim_lines
from tamis.plans.listings import prediction, pricing
from tamis.plans.listings.files import read_listing_export
from tamis.plans.people.contacts import read_contact_files
from tamis.plans.products.cleaning import read_product_files, write_ingredient_flags
from tamis.plans.products.queries import products_clean
from tamis.plans.wine import clients
from tamis.plans.wine.queries import SALES_YEAR, load_wine_tables
from tamis.plans.wine.schema import CLIENTS, SALES, store_tables
from tamis.plans.words.files import count_words_in_files
from tamis.session import build_session
from tamis.sources.lookups import (
    LOOKUP_FIELDS,
    Sheet,
    read_lookup_lines,
    override_lookup_files,
)
from tamis.sources.quoted_lines import strip_doubled_quotes
from tamis.sources.tables import read_table, write_table
from tamis.sources.warehouse import Warehouse
from tamis.streaming import jobs

Query = Callable[..., DataFrame]

FILE_READERS = {
    "communes": read_commune_files,
    "health_claims": read_claim_files,
    "listings": read_listing_export,
    "lookup_lines": read_lookup_lines,
    "people": read_contact_files,
    "products": read_product_files,
}
STREAMS = {
    "documents": jobs.running_word_counts,
    "health_claims": jobs.running_excess_fees,
    "people": jobs.running_contacts,
    "wine_purchases": jobs.running_buyer_totals,
}
REGIONAL_REPORTS = {
    "doctors": regions.doctor_density,
    "fees": regions.fees_by_region,
    "overbilling": regions.density_and_excess,
}
TARGETS = {"price": prediction.PRICE_TARGET, "score": prediction.SCORE_TARGET}


def find_queries() -> dict[str, Query]:
    """Discover the public `(spark, data_dir) -> DataFrame` functions in all `queries` modules."""
    submodules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    packages = [submodule.name for submodule in submodules if submodule.ispkg] + [
        "tamis.streaming"
    ]
    modules = [importlib.import_module(f"{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__.get("return") == "DataFrame"
        and not name.startswith("_")
    }


def _parse_keyword_arguments(
    function: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse `NAME=VALUE` strings, converting each value to the type of its parameter's default."""
    parameters = inspect.signature(function).parameters
    converters = {
        int: int,
        datetime.date: datetime.date.fromisoformat,
        tuple: lambda text: text.split(","),
        dict: lambda text: dict(pair.split(":", 1) for pair in text.split(",")),
    }
    kwargs = {}
    for name, _, value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise SystemExit(f"{function.__name__} has no parameter {name}.")
        kwargs[name] = converters.get(type(parameters[name].default), str)(value)
    return kwargs


def _write_or_show(df: DataFrame, into: str | None) -> None:
    if into:
        df.write.parquet(into)
    else:
        df.show(truncate=False)


def list_queries() -> None:
    """List the available queries."""
    for name, query in find_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    into: str | None,
    param: Sequence[str],
) -> None:
    """Run a query on a directory of raw tables, and show or write its result."""
    query = find_queries()[name]
    _write_or_show(
        query(spark, data_dir, **_parse_keyword_arguments(query, param)), into
    )


def import_files(
    spark: SparkSession, table: str, source: str, data_dir: str, param: Sequence[str]
) -> None:
    """Ingest delimited files into a new raw table that all queries can read."""
    reader = FILE_READERS[table]
    write_table(
        reader(spark, source, **_parse_keyword_arguments(reader, param)),
        data_dir,
        table,
    )


def census_report(
    spark: SparkSession,
    communes: str,
    areas: str,
    into: str | None,
    param: Sequence[str],
) -> None:
    """Report population and density per department from census and area files."""
    options = _parse_keyword_arguments(read_commune_files, param)
    communes_df = read_commune_files(spark, communes, **options)
    _write_or_show(
        build_department_report(communes_df, read_area_files(spark, areas, **options)),
        into,
    )


def regional_report(
    spark: SparkSession,
    report: str,
    data_dir: str,
    into: str | None,
    sheet: Sequence[list[str]],
) -> None:
    """Report on doctors and fees per region, optionally overriding individual lookup files."""
    overrides = {name: Sheet(*source_args) for name, *source_args in sheet}
    if unknown_names := overrides.keys() - LOOKUP_FIELDS.keys():
        raise SystemExit(
            f"No lookup file is called {', '.join(sorted(unknown_names))}."
        )
    lookups_df = override_lookup_files(
        read_table(spark, data_dir, "lookup_lines"), overrides
    )
    claims_args = (
        [read_table(spark, data_dir, "health_claims")]
        if report == "overbilling"
        else []
    )
    _write_or_show(REGIONAL_REPORTS[report](*claims_args, lookups_df), into)


def ingredient_flags(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Write the cleaned products and one flag per ingredient, split into column groups."""
    write_ingredient_flags(products_clean(spark, data_dir), folder)


def word_count(
    spark: SparkSession, source: str, output: str, lower: bool, top: int
) -> None:
    """Count words in a text file or directory, write `word count` files, and show the top words."""
    counts_df = count_words_in_files(spark, source, output, lower)
    top_k_words(counts_df, top).show(top, truncate=False)


def repair_csv(
    spark: SparkSession, source: str, target: str, single_file: bool
) -> None:
    """Copy a CSV export with all doubled quotes removed."""
    strip_doubled_quotes(spark, source, target, single_file)


def load_claims(
    spark: SparkSession,
    data_dir: str,
    database: str,
    folder: str,
    files: str | None,
    encoding: str,
) -> None:
    """Load decoded claims, quarantining records that are malformed or have an unknown region."""
    if files:
        claims_df = read_claim_lines(spark, files, encoding)
    else:
        claims_df = read_table(spark, data_dir, "health_claims")
    lookups_df = read_table(spark, data_dir, "lookup_lines")
    ingest_claims(claims_df, lookups_df, Warehouse(spark, database, folder))


def load_wine(
    spark: SparkSession, data_dir: str, database: str, folder: str, year: int
) -> None:
    """Load the six normalized wine tables into the warehouse and create their views."""
    warehouse = Warehouse(spark, database, folder)
    store_tables(warehouse, load_wine_tables(spark, data_dir))
    clients.create_buyer_views(warehouse)
    clients.create_place_totals_view(warehouse, year)


def promote(spark: SparkSession, database: str, folder: str) -> None:
    """Promote the high-volume buyers in the wine clients table."""
    warehouse = Warehouse(spark, database, folder)
    for table in (CLIENTS, SALES):
        warehouse.attach(table.name, table.schema, table.key)
    clients.promote(warehouse, warehouse.read("vente"))


def model_errors(spark: SparkSession, target: str, data_dir: str) -> None:
    """Train an elastic net and a random forest on the raw listings and show their test RMSE."""
    listings_df, lookups_df = (
        read_table(spark, data_dir, t) for t in ("listings", "lookup_lines")
    )
    predictions_df = prediction.compare_regressions(
        listings_df, lookups_df, TARGETS[target]
    )
    predictions_df.select("rmse_linear", "rmse_forest").distinct().show()


def learn_prices(spark: SparkSession, data_dir: str, store: str) -> None:
    """Train the weekly-price models on the raw listings and save them to a new directory."""
    listings_df, lookups_df = (
        read_table(spark, data_dir, t) for t in ("listings", "lookup_lines")
    )
    pricing.train_and_save_price_models(listings_df, lookups_df, store)


def suggest_prices(
    spark: SparkSession, data_dir: str, store: str, into: str | None
) -> None:
    """Suggest a weekly price for every raw listing using the saved models."""
    _write_or_show(
        pricing.suggest_prices(read_table(spark, data_dir, "listings"), store), into
    )


def stream(
    spark: SparkSession, table: str, source: str, folder: str, every: str | None
) -> None:
    """Incrementally update a result table from a stream of raw-table Parquet files."""
    streaming_job = STREAMS[table](jobs.read_file_stream(spark, source, table), folder)
    if every:
        streaming_job.start(processingTime=every).awaitTermination()
    else:
        streaming_job.catch_up().show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tamis", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        command: str, job: Callable, *positionals: str, **choices
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            command, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name, allowed in choices.items():
            subparser.add_argument(
                name, choices=sorted(allowed), metavar=name, help="%(choices)s"
            )
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    param_options = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    add_command("list", list_queries)
    query_cmd = add_command("query", run_query, "data_dir", name=find_queries())
    query_cmd.add_argument("--param", help="such as vintage=1983", **param_options)
    import_cmd = add_command(
        "import", import_files, "source", "data_dir", table=FILE_READERS
    )
    import_cmd.add_argument("--param", help="such as encoding=cp1252", **param_options)
    census_cmd = add_command("census-report", census_report, "communes", "areas")
    census_cmd.add_argument(
        "--param", help="such as headings=dept_code:DEP,nom:NAME", **param_options
    )
    regional_cmd = add_command(
        "regional-report", regional_report, "data_dir", report=REGIONAL_REPORTS
    )
    sheet_metavar = "FILE_NAME", "PATH", "SEPARATOR", "ENCODING"
    regional_cmd.add_argument(
        "--sheet", action="append", default=[], nargs=4, metavar=sheet_metavar
    )
    add_command("ingredient-flags", ingredient_flags, "data_dir", "folder")
    words_cmd = add_command("word-count", word_count, "source", "output")
    words_cmd.add_argument(
        "--lower", action="store_true", help="ignore case, split at white space"
    )
    words_cmd.add_argument("--top", type=int, default=50)
    repair_cmd = add_command("repair-csv", repair_csv, "source", "target")
    repair_cmd.add_argument("--single-file", action="store_true")
    claims_cmd = add_command(
        "load-claims", load_claims, "data_dir", "database", "folder"
    )
    claims_cmd.add_argument(
        "--files", help="semicolon-separated files to load instead of the table"
    )
    claims_cmd.add_argument("--encoding", default="cp1252")
    wine_cmd = add_command("load-wine", load_wine, "data_dir", "database", "folder")
    wine_cmd.add_argument(
        "--year", type=int, default=SALES_YEAR, help="for the view of place totals"
    )
    add_command("promote", promote, "database", "folder")
    add_command("model", model_errors, "data_dir", target=TARGETS)
    add_command("learn-prices", learn_prices, "data_dir", "store")
    prices_cmd = add_command("suggest-prices", suggest_prices, "data_dir", "store")
    stream_cmd = add_command("stream", stream, "source", "folder", table=STREAMS)
    stream_cmd.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )
    for report_cmd in (query_cmd, census_cmd, regional_cmd, prices_cmd):
        report_cmd.add_argument(
            "--into", help="a new folder for the whole result, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    if job is list_queries:
        job()
    else:
        job(build_session(f"tamis {job.__name__}"), **arguments)
