"""Tests for product API response parsing and pagination. The malformed response bodies are synthetic."""

import json
from datetime import date
from random import Random

from pyspark.sql import functions as F

from salesflow import schemas
from salesflow.sources import paging
from salesflow.sources.paging import fetch_pages, build_web_service
from tests.support import make_df, collect_rows

DAY = date(2025, 1, 6)


def responses(spark, *bodies):
    return make_df(
        spark,
        schemas.RESPONSES,
        [(n, str(DAY), "page", 200, body, None) for n, body in enumerate(bodies)],
    )


def random_value(rng, depth):
    if not depth or rng.random() < 0.2:
        return rng.choice([0, -1.5e30, 12, True, None, "", 'a"[{\\', "é\n好", "},"])
    items = [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
    return (
        items
        if rng.random() < 0.4
        else dict(zip(rng.sample(["a", "é", '"', "b]"], len(items)), items))
    )


def test_pagination_stops_when_api_never_signals_last_page(spark):
    pages_df = fetch_pages(
        spark,
        build_web_service("{page}", lambda request: (200, "[]")),
        [DAY],
        patience=50,
    )[1]
    assert collect_rows(pages_df.agg(F.count("*"), F.max("end_page"))) == [
        (paging.INITIAL_BATCH_PAGES, None)
    ]
