"""Pagination of quotes and projects for customers with too many lines for a single report row."""

from pyspark.sql import DataFrame, SparkSession

from salesfolio.operators.grouping import union_by_name, aggregate_by
from salesfolio.operators.joins import join_lookup
from salesfolio.operators.numbering import add_row_numbers
from salesfolio.report.documents import LINE_DETAILS, project_lines, get_quote_lines
from salesfolio.sources.scratch import resolve_output_folder, staging_scope
from salesfolio.sources.tables import PlainTable
from salesfolio.sources.warehouse import Warehouse

PAGE_SIZE = 200


def paginate_documents(warehouse: Warehouse, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate lines per paying customer, section and timeframe, newest first, starting at page 1.

    Row numbers are assigned globally, so sorting and pagination stay distributed even for the largest customer.
    """
    if page_size < 1:
        raise ValueError(f"a page needs at least one line, not {page_size}")
    sections = {
        "quotes": get_quote_lines(warehouse),
        "projects": project_lines(warehouse),
    }
    lines = union_by_name(
        df.selectExpr(f"'{name}' AS section", "*") for name, df in sections.items()
    )
    lines = lines.filter("cust IS NOT NULL").selectExpr(
        "*", "concat_ws(' ', section, tf, cust) AS listing"
    )
    numbered_lines = add_row_numbers(
        lines,
        "listing",
        lines.dt.desc(),
        *(lines[name].asc_nulls_last() for name in LINE_DETAILS),
    )
    listing_stats = aggregate_by(
        numbered_lines,
        ["listing"],
        start="min(number)",
        pages=f"(count(*) - 1) DIV {page_size:d} + 1",
    )
    page_expr = f"(number - start) DIV {page_size:d} + 1 AS page"
    paged_lines = join_lookup(numbered_lines, listing_stats, "listing").selectExpr(
        "*", page_expr
    )
    sorted_lines_expr = f"sort_array(collect_list(struct(number, struct(dt, {', '.join(LINE_DETAILS)}) AS line))).line"
    return aggregate_by(
        paged_lines, ["cust", "section", "tf", "page", "pages"], lines=sorted_lines_expr
    )


@staging_scope()
def document_pages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write all quote and project lines in bounded pages that the web shop can fetch one at a time."""
    pages = paginate_documents(Warehouse(spark, source), page_size)
    return (
        PlainTable(spark, f"{resolve_output_folder(spark, output)}/document_pages")
        .replace(pages)
        .read()
    )
