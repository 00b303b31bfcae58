"""A paged REST resource as a Spark data source, read in parallel on the executors.

Partition ``i`` of ``n`` requests the pages at offsets ``i, i + n, i + 2n, ...``
(times the page size) until it meets an empty page, so every page is requested
once and the read ends without a central loop.  Records are returned as the
exact text the service sent, with the page offset and their position in it.

Options:
  ``url``        template with ``{offset}`` and ``{limit}`` (and ``{start}``/``{end}`` for a window), e.g.
                 ``https://host/deliveries?from={start}&to={end}&offset={offset}&limit={limit}``
                 (``file:`` URLs work too)
  ``start``, ``end``  bounds of a time-window request (default 1970-01-01 and 2099-01-01)
  ``page_size``  records per page (default 50)
  ``readers``    number of parallel partitions (default 4)
  ``format``     ``lines`` (one record per line), ``json_array`` (a JSON array of records) or ``json_strings``
                 (a JSON array of strings, each a record's text: safe for any characters and for broken records)
  ``header.*``   request headers, e.g. ``header.X-API-KEY``

``paged_rest_windows`` reads many one-day windows, from ``first_day`` to
``last_day``: each reader takes whole days and pages through one after the other.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Iterator
from datetime import date, datetime, time, timedelta

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "page_offset int, position int, record string"


def split_records(body: str, fmt: str) -> list[str]:
    """The records of one page body, each as the exact text served."""
    if fmt == "lines":
        return [line for line in body.split("\n") if line.strip()]
    if fmt == "json_strings":
        return json.loads(body)
    decoder = json.JSONDecoder()
    text = body.strip()
    if not text.startswith("["):
        raise ValueError("expected a JSON array page")
    out, i = [], 1
    while True:
        while i < len(text) and text[i] in " \t\r\n,":
            i += 1
        if i >= len(text) or text[i] == "]":
            return out
        _, end = decoder.raw_decode(text, i)
        out.append(text[i:end])
        i = end


def fetch_page(url: str, headers: dict, fmt: str) -> list[str]:
    """One page.  Only an empty page ends a read; a missing one is an error."""
    with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=60) as response:
        return split_records(response.read().decode("utf-8"), fmt)


class PagedRestReader(DataSourceReader):
    def __init__(self, options: dict) -> None:
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 50))
        self.readers = int(options.get("readers", 4))
        self.fmt = options.get("format", "lines")
        self.start = options.get("start", "1970-01-01")
        self.end = options.get("end", "2099-01-01")
        self.headers = {k[len("header."):]: v for k, v in options.items() if k.startswith("header.")}

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(i) for i in range(self.readers)]

    def pages(self, start: str, end: str, first: int = 0, step: int = 1) -> Iterator[tuple]:
        """Records of pages ``first``, ``first + step``, ... of one window, until an empty page."""
        page = first
        while True:
            offset = page * self.page_size
            url = self.url.format(offset=offset, limit=self.page_size, start=start, end=end)
            records = fetch_page(url, self.headers, self.fmt)
            if not records:
                return
            for position, record in enumerate(records):
                yield (offset, position, record)
            page += step

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return self.pages(self.start, self.end, partition.value, self.readers)


class PagedWindowsReader(PagedRestReader):
    def __init__(self, options: dict) -> None:
        super().__init__(options)
        self.first_day = date.fromisoformat(options["first_day"])
        self.days = (date.fromisoformat(options["last_day"]) - self.first_day).days + 1

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for i in range(partition.value, self.days, self.readers):
            day = self.first_day + timedelta(days=i)
            for record in self.pages(day.isoformat(), (day + timedelta(days=1)).isoformat()):
                yield (datetime.combine(day, time()), *record)


class PagedRestDataSource(DataSource):
    """``spark.read.format("paged_rest")``: a REST resource read page by page until an empty page."""

    @classmethod
    def name(cls) -> str:
        return "paged_rest"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedRestReader(dict(self.options))


class PagedWindowsDataSource(DataSource):
    """``spark.read.format("paged_rest_windows")``: a REST resource read day by day, each until an empty page."""

    @classmethod
    def name(cls) -> str:
        return "paged_rest_windows"

    def schema(self) -> str:
        return f"window_start timestamp_ntz, {SCHEMA}"

    def reader(self, schema) -> DataSourceReader:
        return PagedWindowsReader(dict(self.options))


def read_paged_windows(spark, url: str, first_day: date, last_day: date, readers: int = 4, page_size: int = 50,
                       fmt: str = "json_array"):
    """Every record served for each day from ``first_day`` to ``last_day``, with its window, page and position.

    A day without records gives no rows; a page that can't be read fails the job.
    """
    spark.dataSource.register(PagedWindowsDataSource)
    options = {"url": url, "first_day": first_day.isoformat(), "last_day": last_day.isoformat(), "readers": readers,
               "page_size": page_size, "format": fmt}
    return spark.read.format("paged_rest_windows").options(**options).load()


def read_paged(spark, url: str, readers: int = 4, page_size: int = 50, fmt: str = "lines", headers=None,
               start: str | None = None, end: str | None = None):
    """Read a paged resource into a DataFrame of ``page_offset, position, record``.

    With ``start``/``end`` the same reader pages through one time window, such
    as the deliveries of one day (the bounds are passed to the service as given).
    """
    spark.dataSource.register(PagedRestDataSource)
    reader = (spark.read.format("paged_rest").option("url", url).option("readers", readers)
              .option("page_size", page_size).option("format", fmt))
    if start is not None:
        reader = reader.option("start", start)
    if end is not None:
        reader = reader.option("end", end)
    for key, value in (headers or {}).items():
        reader = reader.option(f"header.{key}", value)
    return reader.load()
