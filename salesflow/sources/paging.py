"""Reader for paginated APIs with an unknown page count."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.operators.joins import skew_join
from salesflow.operators.rows import union_batches
from salesflow.sources.responses import with_failure_reason
from salesflow.sources.rest import Transport, call_id, rest_source
from salesflow.storage import materialize

PAGE_KEYS = ["load_date", "page_no"]
INITIAL_BATCH_PAGES = 64
MAX_ATTEMPTS = 3

# Stop paginating after this many consecutive pages with no new data and no end-of-pagination signal.
MAX_PAGES_WITHOUT_NEW_DATA = 256

# No Content, Not Found, Gone, Range Not Satisfiable
END_STATUSES = (204, 404, 410, 416)

# Takes requests with ``load_date``, ``page_no`` and ``attempt``, and adds the call log columns and ``is_end``.
type Service = Callable[[DataFrame], DataFrame]


def build_web_service(
    url_template: str, transport: Transport, stop_on_empty_page: bool = False
) -> Service:
    """Build a `Service` from a URL template. A URL without a ``{page}`` placeholder is treated as a single page.

    Pagination ends on one of the `END_STATUSES` or, with ``stop_on_empty_page``, on an empty JSON array.
    """

    def fetch(requests_df: DataFrame) -> DataFrame:
        url = F.replace(
            F.lit(url_template), F.lit("{page}"), F.col("page_no").cast("string")
        )
        is_end = F.col("http_status").isin(*END_STATUSES)
        if stop_on_empty_page:
            is_end |= (F.col("http_status") == 200) & F.col("body").rlike(
                r"\A\s*+\[\s*+\]\s*+\z"
            )
        responses_df = rest_source(requests_df.withColumn("url", url), transport)
        return responses_df.withColumns({"response_id": call_id(), "is_end": is_end})

    def fetch_single_page(requests_df: DataFrame) -> DataFrame:
        end_signal_df = requests_df.filter("page_no = 2").withColumn(
            "is_end", F.lit(True)
        )
        return union_batches([fetch(requests_df.filter("page_no = 1")), end_signal_df])

    return fetch if "{page}" in url_template else fetch_single_page


def fetch_pages(
    spark: SparkSession,
    service: Service,
    load_dates: Sequence[date],
    max_attempts: int = MAX_ATTEMPTS,
    patience: int | None = MAX_PAGES_WITHOUT_NEW_DATA,
) -> tuple[DataFrame, DataFrame]:
    """Fetch the pages for each load date, and return the call log and its `summarize_page_outcomes` result.

    Pages are requested in parallel, in exponentially growing batches. A failed page is retried in the next batch,
    up to ``max_attempts`` attempts in total. Pagination stops at the service's end signal, or after ``patience``
    consecutive pages with no new data.
    """
    batches = []
    retry_dfs = []
    last_page = 0
    pending_dates = list(load_dates)
    while pending_dates or retry_dfs or not batches:
        first_page = last_page + 1
        last_page = max(INITIAL_BATCH_PAGES, 2 * last_page)
        load_date_col = F.explode(F.lit(pending_dates).cast("array<date>")).alias(
            "load_date"
        )
        new_requests_df = spark.range(first_page, last_page + 1).select(
            load_date_col, F.col("id").alias("page_no"), F.lit(1).alias("attempt")
        )
        responses_df = with_failure_reason(
            service(union_batches([new_requests_df, *retry_dfs]))
        ).fillna({"is_end": False})
        batches.append(
            materialize(
                responses_df.withColumn(
                    "succeeded", F.isnull("reason") & ~F.col("is_end")
                ).drop("reason")
            )
        )
        pages_df = materialize(summarize_page_outcomes(union_batches(batches)))
        retryable_df = pages_df.filter(
            ~F.col("succeeded") & (F.col("attempts") < max_attempts)
        )
        retry_dfs = (
            []
            if retryable_df.isEmpty()
            else [
                retryable_df.select(
                    *PAGE_KEYS, (F.col("attempts") + 1).alias("attempt")
                )
            ]
        )
        if pending_dates:
            pending_df = pages_df.filter(F.col("page_no") == last_page).select(
                "load_date"
            )
            if patience is not None and last_page >= patience:
                pending_df = pending_df.intersect(
                    _find_days_with_new_content(
                        union_batches(batches), last_page - patience
                    )
                )
            pending_dates = [load_date for (load_date,) in pending_df.collect()]
    return union_batches(batches), pages_df


def summarize_page_outcomes(calls_df: DataFrame) -> DataFrame:
    """Return ``attempts``, ``succeeded`` and ``end_page`` for each page before its load date's end page.

    ``attempts`` is the highest attempt number in any run. The end page is the first end signal after the last
    successful page, so an earlier end signal counts as a failed page.
    """
    pages_df = calls_df.groupBy(*PAGE_KEYS).agg(
        F.max("attempt").alias("attempts"), F.bool_or("succeeded").alias("succeeded")
    )
    last_success_df = (
        calls_df.filter("succeeded")
        .groupBy("load_date")
        .agg(F.max("page_no").alias("last_good"))
    )
    end_signals_df = skew_join(calls_df, last_success_df, ["load_date"], "left").filter(
        "is_end AND page_no > coalesce(last_good, 0)"
    )
    end_pages_df = end_signals_df.groupBy("load_date").agg(
        F.min("page_no").alias("end_page")
    )
    return skew_join(pages_df, end_pages_df, ["load_date"], "left").filter(
        "end_page IS NULL OR page_no < end_page"
    )


def split_calls_at_last_page(
    calls_df: DataFrame, pages_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``calls_df`` into the calls up to and including each load date's last page, and the rest.

    ``pages_df`` comes from `summarize_page_outcomes`. The last page numbers are broadcast to avoid shuffling
    response bodies.
    """
    last_pages_df = F.broadcast(
        pages_df.groupBy(F.col("load_date").alias("_day")).agg(
            F.max("page_no").alias("_last_page")
        )
    )
    in_page_range = F.expr("load_date = _day AND page_no <= _last_page")
    return calls_df.join(last_pages_df, in_page_range, "left_semi"), calls_df.join(
        last_pages_df, in_page_range, "left_anti"
    )


def _find_days_with_new_content(calls_df: DataFrame, after_page: int) -> DataFrame:
    """Return the load dates where a page after ``after_page`` had a response body not seen on any earlier page."""
    first_seen_df = (
        calls_df.filter("succeeded")
        .groupBy("load_date", F.xxhash64("body"))
        .agg(F.min("page_no").alias("first"))
    )
    return first_seen_df.filter(F.col("first") > after_page).select("load_date")
