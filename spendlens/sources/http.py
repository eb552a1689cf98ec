"""Paged reads from the public expense API, landed as ``raw_pages`` rows.

The keys to read (``None`` for the member roster, a member id for its expenses) form a
DataFrame; each partition reads its keys one after another on an executor, so the
number of partitions caps the number of concurrent requests. Every response becomes
one row, successful or not, and reading a key stops at its first terminal page (the
rule :mod:`spendlens.sources.pages` applies when decoding). A key that fails is
recorded as error rows and never stops the other keys. Rows are yielded a few pages at a
time, so a long sequence never sits in memory.

The HTTP client is a *transport*: a picklable callable ``(url, params, timeout) ->
(status, body)`` built on the executor by a factory. The default uses the standard
library; tests and replays pass their own.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import batched

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens import schemas

# Endpoints of the public API (Brazilian Chamber of Deputies open data, v2).
ROSTER_URL = "https://dadosabertos.camara.leg.br/api/v2/deputados"
EXPENSES_URL = "https://dadosabertos.camara.leg.br/api/v2/deputados/{member_id}/despesas"

# Query parameters of each endpoint, besides the page number.
ROSTER_PARAMS = {"ordem": "ASC", "ordenarPor": "nome"}
EXPENSE_PARAMS = {"ordem": "ASC", "ordenarPor": "dataDocumento"}

#: Pages that a task hands on together.
PAGES_AT_ONCE = 50

Transport = Callable[[str, dict, float], tuple[int, str]]


@dataclass(frozen=True)
class FetchOptions:
    """Paging, pacing and retry settings: 100 records a page, a 1 s pause after each
    response, up to 5 retries with exponential backoff on throttling and server errors.

    A roster request may take longer than one for a member's expenses.
    """

    page_size: int = 100
    pause_seconds: float = 1.0
    retries: int = 5
    backoff_seconds: float = 5.0
    retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)
    timeout_seconds: float = 30.0
    roster_timeout_seconds: float = 60.0
    headers: dict = field(default_factory=lambda: {"Accept": "application/json"})


class UrllibTransport:
    """GET with the standard library; returns (status, body text)."""

    def __init__(self, headers: dict | None = None):
        self.headers = dict(headers or {})

    def __call__(self, url: str, params: dict, timeout: float) -> tuple[int, str]:
        full = f"{url}?{urllib.parse.urlencode(params)}"
        request = urllib.request.Request(full, headers=self.headers)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")


def default_transport_factory(options: FetchOptions) -> Transport:
    return UrllibTransport(options.headers)


def _not_json(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def is_terminal(status: int | None, body: str | None) -> bool:
    """The decode stop rule, applied while reading: non-200, blank, invalid JSON or no records."""
    if status != 200 or body is None or not body.strip():
        return True
    try:
        dados = json.loads(body, parse_constant=_not_json).get("dados")
    except (ValueError, AttributeError):
        return True
    return not isinstance(dados, list) or not dados


def _get_with_retries(
    transport: Transport, url: str, params: dict, timeout: float, options: FetchOptions
) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) after up to ``options.retries`` retries with exponential backoff."""
    status, body, error = None, None, None
    for attempt in range(options.retries + 1):
        try:
            status, body = transport(url, params, timeout)
            error = None if status == 200 else f"HTTP {status}"
        except Exception as exc:  # transport failures become rows, never task failures
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        retryable = status is None or status in options.retry_statuses
        if not retryable or attempt == options.retries:
            break
        time.sleep(options.backoff_seconds * (2 ** attempt))
    return status, body, error


def read_key(
    transport: Transport, run_id: int, member_id: int | None, url: str, params: dict, options: FetchOptions, page: int = 1
) -> Iterator[dict]:
    """Rows for one key's pages from ``page`` on, up to and including its first terminal page."""
    timeout = options.roster_timeout_seconds if member_id is None else options.timeout_seconds
    while True:
        query = {**params, "itens": options.page_size, "pagina": page}
        status, body, error = _get_with_retries(transport, url, query, timeout, options)
        yield {
            "run_id": run_id, "member_id": member_id, "page": page, "status": status, "body": body,
            "error": error, "fetched_at": pd.Timestamp(dt.datetime.now(dt.timezone.utc)),
        }
        if options.pause_seconds:
            time.sleep(options.pause_seconds)
        if is_terminal(status, body):
            return
        page += 1


def _reader(run_id: int, options: FetchOptions, factory: Callable[[FetchOptions], Transport]):
    columns = [f.name for f in schemas.RAW_PAGES.fields]

    def read_keys(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
        transport = factory(options)
        for keys in batches:
            for member_id, page in zip(keys["member_id"].tolist(), keys["next_page"].tolist()):
                key = None if pd.isna(member_id) else int(member_id)
                url = ROSTER_URL if key is None else EXPENSES_URL.format(member_id=key)
                params = ROSTER_PARAMS if key is None else EXPENSE_PARAMS
                yield from read_key(transport, run_id, key, url, params, options, page)

    def read_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batched(read_keys(batches), PAGES_AT_ONCE):
            yield pd.DataFrame(rows, columns=columns).astype({"member_id": "Int64", "page": "int32", "status": "Int32"})

    return read_partition


def read_pages(
    keys: DataFrame,
    run_id: int,
    max_parallel: int = 5,
    options: FetchOptions = FetchOptions(),
    transport_factory: Callable[[FetchOptions], Transport] = default_transport_factory,
) -> DataFrame:
    """Landed pages for every key of ``keys`` (column ``member_id``; null = the roster).

    Reading starts at page 1, or at the page that a column ``next_page`` names.
    ``max_parallel`` partitions read concurrently. The result is lazy and re-running it
    fetches again, so land it once (write it) before transforming it.
    """
    start = F.col("next_page") if "next_page" in keys.columns else F.lit(1)
    return keys.select("member_id", start.alias("next_page")).repartition(max_parallel).mapInPandas(
        _reader(run_id, options, transport_factory), schemas.RAW_PAGES
    )


def roster_key(spark: SparkSession) -> DataFrame:
    """The single key of the roster sequence."""
    return spark.createDataFrame([(None,)], T.StructType([T.StructField("member_id", T.LongType())]))
