"""Tests for error handling in the REST source and the extract reader."""

import re
import uuid
from datetime import date
from email.message import Message
from io import BytesIO
from urllib.error import HTTPError

import pytest
from pyspark.errors import AnalysisException

from salesflow import schemas
from salesflow.plans.orders import load_orders
from salesflow.sources import rest
from salesflow.sources.extract import read_table
from salesflow.sources.rest import http_transport, rest_source
from tests.support import make_df, collect_rows


class TestService:
    def test_failed_request_produces_error_row(self, spark):
        def fake_transport(request):
            if request["url"] == "page 2":
                raise TimeoutError("timed out")
            return 200, request["url"].upper()

        requests_df = make_df(
            spark, "url string", [(f"page {page}",) for page in (1, 2, 3)]
        )
        assert collect_rows(
            rest_source(requests_df, fake_transport, tasks=2).drop("fetched_at")
        ) == [
            ("page 1", 200, "PAGE 1", None),
            ("page 2", None, None, "timed out"),
            ("page 3", 200, "PAGE 3", None),
        ]

    def test_http_error_returns_status_and_body(self, monkeypatch):
        def fake_urlopen(request, timeout):
            raise HTTPError(request.full_url, 503, "busy", Message(), BytesIO(b"later"))

        monkeypatch.setattr(rest, "urlopen", fake_urlopen)
        assert http_transport()({"url": "https://shop.invalid/products"}) == (
            503,
            "later",
        )


def test_missing_table_fails_fast(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "src_orders")
