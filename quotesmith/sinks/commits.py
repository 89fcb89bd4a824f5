"""A small commit protocol for tables written from micro-batches.

Every write goes to a fresh attempt folder and is published by a marker file that names the attempt.  A marker is
written under another name and renamed into place, so it is whole or absent.  A micro-batch is known by its query's id
and its batch id: a replay finds its work committed, while a query with a new checkpoint is a new source.
Keyed tables are numbered versions, each built from the newest one, whoever wrote that.  Files of a failed attempt
stay where they are and readers ignore them.

Layout under a target folder::

    data/<partition columns>/batch_id=<n>/attempt=<token>/part-*.parquet
    versions/v=<n>/attempt=<token>/part-*.parquet
    _commits/batch=<commit>      (text: the committed attempt's token)
    _commits/version=<n>         (text: token, and the commit that wrote it)
    _newest/version              (text: a version number; the newest is that or one of the next)
"""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, text: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(text)


def _fs(spark: SparkSession, text: str):
    p = _path(spark, text)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, text: str) -> bool:
    fs, p = _fs(spark, text)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, text: str):
    fs, p = _fs(spark, text)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jio = _jvm(spark).java.io
        reader = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def put_text(spark: SparkSession, text: str, content: str, replace: bool = False) -> bool:
    """Put a small file in place, whole or not at all; False if it exists and is not to be replaced.

    An empty file, as an interrupted writer may have left it, counts as absent.
    """
    fs, p = _fs(spark, text)
    replace = replace or (fs.exists(p) and fs.getFileStatus(p).getLen() == 0)
    if fs.exists(p) and not replace:
        return False
    folder, _, name = text.rpartition("/")
    draft = _path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")  # readers skip hidden files
    out = fs.create(draft, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(_jvm(spark).org.apache.hadoop.fs, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE if replace else rename.NONE
    files = _jvm(spark).org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(draft), fs.makeQualified(p), how)
    except Py4JJavaError:
        fs.delete(draft, False)
        if fs.exists(p):  # another writer was first
            return False
        raise
    return True


def commit_name(spark: SparkSession, batch_id: int) -> str:
    """Names a micro-batch by the id of the streaming query that runs it (kept in its checkpoint) and its batch id."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    return f"{query}-{int(batch_id):012d}"


def new_token() -> str:
    return uuid.uuid4().hex


def _marker(target: str, kind: str, name) -> str:
    return f"{target.rstrip('/')}/_commits/{kind}={name}"


def append_batch(df: DataFrame, target: str, batch_id: int, partition_by=(), every_attempt: bool = False) -> bool:
    """Append a micro-batch's rows once; False if the same query committed this batch before (a replay).

    With ``every_attempt`` a repeated batch appends its rows again, as a log of attempts needs.
    """
    spark, token = df.sparkSession, new_token()
    marker = _marker(target, "batch", commit_name(spark, batch_id) + (f"-{token}" if every_attempt else ""))
    if read_text(spark, marker):
        return False
    rows = df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).withColumn("attempt", F.lit(token))
    rows.write.mode("append").partitionBy(*partition_by, "batch_id", "attempt").parquet(f"{target.rstrip('/')}/data")
    return put_text(spark, marker, token)


def _holds_rows(spark: SparkSession, folder: str) -> bool:
    """Whether a partitioned folder has any partition: batches without rows leave none."""
    fs, p = _fs(spark, folder)
    entries = fs.listStatusIterator(p)
    while entries.hasNext():
        if entries.next().isDirectory():
            return True
    return False


def read_appended(spark: SparkSession, target: str):
    """The committed rows of an append-only table (None while no row is stored).

    Rows of attempts that never committed are left out by a semi join with the markers, which Spark reads.
    """
    if not exists(spark, f"{target.rstrip('/')}/_commits") or not _holds_rows(spark, f"{target.rstrip('/')}/data"):
        return None
    markers = spark.read.option("pathGlobFilter", "batch=*").text(f"{target.rstrip('/')}/_commits")
    chosen = markers.select(F.trim("value").alias("attempt"))
    return spark.read.parquet(f"{target.rstrip('/')}/data").join(chosen, "attempt", "left_semi")


def newest_version(spark: SparkSession, target: str):
    """Number of the newest committed version, or None: the noted one, or a later one not noted yet."""
    noted = read_text(spark, f"{target.rstrip('/')}/_newest/version")
    n = int(noted) if noted else -1
    while read_text(spark, _marker(target, "version", n + 1)):
        n += 1
    return n if n >= 0 else None


def write_version(df: DataFrame, target: str, commit: str = None) -> DataFrame:
    """Write ``df`` as the table's next version and return it as stored.

    If another writer commits that version meanwhile, this fails: ``df`` may rest on an outdated one.
    """
    spark, token = df.sparkSession, new_token()
    newest = newest_version(spark, target)
    n = 0 if newest is None else newest + 1
    df.write.mode("errorifexists").parquet(version_folder(target, n, token))
    if not put_text(spark, _marker(target, "version", n), f"{token}\n{commit or ''}"):
        raise RuntimeError(f"another writer committed version {n} of {target} at the same time; run this write again")
    if commit:
        put_text(spark, _marker(target, "done", commit), str(n))
    put_text(spark, f"{target.rstrip('/')}/_newest/version", str(n), replace=True)
    return spark.read.parquet(version_folder(target, n, token))


def version_of(spark: SparkSession, target: str, commit: str):
    """The version that a commit has written, or None."""
    done = read_text(spark, _marker(target, "done", commit))
    if done:
        return int(done)
    n = newest_version(spark, target)  # a writer may have stopped before it noted its commit
    return n if n is not None and read_text(spark, _marker(target, "version", n)).split("\n")[1:] == [commit] else None


def version_folder(target: str, version: int, token: str) -> str:
    return f"{target.rstrip('/')}/versions/v={int(version):012d}/attempt={token}"


def read_version(spark: SparkSession, target: str, version: int = None):
    """A committed version, the newest by default, or None."""
    n = newest_version(spark, target) if version is None else version
    marker = None if n is None else read_text(spark, _marker(target, "version", n))
    return spark.read.parquet(version_folder(target, n, marker.split("\n")[0])) if marker else None
