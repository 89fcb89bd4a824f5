"""The listing API as a Spark data source (Python Data Source API).

``listing_api`` reads one page of the market listing per input partition, so pages are fetched in parallel on
executors: ``url`` plus the request parameters ``vs_currency``, ``order``, ``per_page`` and ``pages``, with a timeout and
retries.  ``mode=detail`` with ``ids`` (comma-separated) fetches one detail document per asset instead.  All pages of one
sweep share a ``poll_id``.

As a stream each micro-batch is one sweep; its offset is the time at which it was planned.  Answers cannot be asked for
again, so a live stream should land its responses before anything else uses them; stored responses are read with
Spark's own file stream.
"""

import datetime
import json
import time
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

RESPONSE_SCHEMA = (
    "response_id bigint, poll_id bigint, page int, per_page int, vs_currency string, status int, body string, "
    "fetched_at timestamp"
)
DETAIL_SCHEMA = "id string, fetched_at timestamp, status int, body string"


#: A response's id is its poll's id times this, plus its page.
PAGES_PER_POLL = 100_000


class PagePartition(InputPartition):
    """One page of a sweep over the listing, or one asset id in detail mode."""

    def __init__(self, page=None, asset=None, poll_id=None):
        super().__init__(page)
        self.page = page
        self.asset = asset
        self.poll_id = poll_id


def _micros(ts) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=datetime.timezone.utc)
    delta = ts - datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def _http_get(url: str, params: dict, timeout: float, retries: int):
    """(status, body) of one GET; network errors are retried, then reported as status 0."""
    full = url + ("?" + urllib.parse.urlencode(params) if params else "")
    last_error = None
    for attempt in range(retries + 1):
        try:
            with urllib.request.urlopen(full, timeout=timeout) as resp:
                return getattr(resp, "status", None) or 200, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except OSError as err:
            last_error = err
            time.sleep(min(2 ** attempt, 10))
    return 0, json.dumps({"error": str(last_error)})


class _Options:
    def __init__(self, options: dict):
        self.o = {k.lower(): v for k, v in options.items()}

    def get(self, key, default=None):
        return self.o.get(key.lower(), default)

    def pages(self):
        if self.get("pages"):
            return list(range(1, int(self.get("pages")) + 1))
        return [int(self.get("page", 1))]


class _ListingReaderBase:
    def __init__(self, options):
        self.opts = _Options(options)

    def _sweep(self, at_us: int = None) -> list:
        """The pages of one sweep; all carry the poll id taken when it was planned."""
        now = _micros(datetime.datetime.now(datetime.timezone.utc)) if at_us is None else at_us
        poll = int(self.opts.get("poll_id", now // 1_000_000))
        return [PagePartition(page=p, poll_id=poll) for p in self.opts.pages()]

    def _read(self, part: PagePartition):
        if self.opts.get("mode") == "detail":
            status, body = _http_get(
                f"{self.opts.get('url').rstrip('/')}/{urllib.parse.quote(part.asset)}", {},
                float(self.opts.get("timeout", 30)), int(self.opts.get("retries", 2)),
            )
            yield (part.asset, datetime.datetime.now(datetime.timezone.utc), status, body)
            return
        params = {
            "vs_currency": self.opts.get("vs_currency", "usd"),
            "order": self.opts.get("order", "market_cap_desc"),
            "per_page": int(self.opts.get("per_page", 100)),
            "page": part.page,
            "sparkline": self.opts.get("sparkline", "false"),
        }
        if self.opts.get("ids"):
            params["ids"] = self.opts.get("ids")
        fetched = datetime.datetime.now(datetime.timezone.utc)
        status, body = _http_get(self.opts.get("url"), params, float(self.opts.get("timeout", 30)), int(self.opts.get("retries", 2)))
        yield (part.poll_id * PAGES_PER_POLL + part.page, part.poll_id, part.page, params["per_page"], params["vs_currency"], status, body, fetched)


class ListingReader(_ListingReaderBase, DataSourceReader):
    def partitions(self):
        if self.opts.get("mode") == "detail":
            ids = [i for i in (self.opts.get("ids") or "").split(",") if i]
            return [PagePartition(asset=i) for i in ids]
        return self._sweep()

    def read(self, partition):
        yield from self._read(partition)


class ListingStreamReader(_ListingReaderBase, DataSourceStreamReader):
    """Micro-batches of responses by fetch time; the offset is the last fetch time included."""

    def initialOffset(self):
        return {"fetched_us": int(self.opts.get("start_us", -1))}

    def latestOffset(self):
        return {"fetched_us": _micros(datetime.datetime.now(datetime.timezone.utc))}

    def partitions(self, start, end):
        return self._sweep(end["fetched_us"])

    def read(self, partition):
        yield from self._read(partition)

    def commit(self, end):
        return None


class ListingSource(DataSource):
    """``spark.read.format("listing_api")``: the market listing, one partition per page."""

    @classmethod
    def name(cls):
        return "listing_api"

    def schema(self):
        return DETAIL_SCHEMA if _Options(self.options).get("mode") == "detail" else RESPONSE_SCHEMA

    def reader(self, schema):
        return ListingReader(self.options)

    def streamReader(self, schema):
        return ListingStreamReader(self.options)


def _ship_by_value() -> None:
    """Send this module's code with the plan, so workers need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def register(spark) -> None:
    """Make ``listing_api`` available to ``spark.read`` and ``spark.readStream``."""
    _ship_by_value()
    spark.dataSource.register(ListingSource)


def rest_page_scan(spark, pages: int, options: dict):
    """Read ``pages`` pages of the listing; each page is one input partition fetched on an executor."""
    register(spark)
    opts = dict(options)
    opts["pages"] = str(int(pages))
    return spark.read.format("listing_api").options(**opts).load()


def rest_poll_stream(spark, options: dict):
    """The listing as an endless stream of responses (see module doc for offsets)."""
    register(spark)
    return spark.readStream.format("listing_api").options(**options).load()


def rest_detail_lookup(ids, options: dict):
    """Fetch the detail document of each distinct asset id in a one-column DataFrame.

    The ids stay distributed: ``mapInPandas`` fetches them on executors, one
    request per id, ``partitions`` tasks at a time (the API's rate limit
    bounds how many should run at once).
    """
    opts = _Options(options)
    url = opts.get("url")
    timeout, retries = float(opts.get("timeout", 30)), int(opts.get("retries", 2))
    parts = int(opts.get("partitions", 4))

    def fetch(batches):
        import pandas as pd

        for batch in batches:
            rows = []
            for asset in batch.iloc[:, 0]:
                status, body = _http_get(f"{url.rstrip('/')}/{urllib.parse.quote(str(asset))}", {}, timeout, retries)
                rows.append((asset, datetime.datetime.now(datetime.timezone.utc), status, body))
            yield pd.DataFrame(rows, columns=["id", "fetched_at", "status", "body"])

    _ship_by_value()
    distinct = ids.select(ids.columns[0]).distinct().repartition(parts)
    return distinct.mapInPandas(fetch, DETAIL_SCHEMA)
