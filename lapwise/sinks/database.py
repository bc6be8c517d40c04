"""JDBC sink that atomically replaces entire tables."""

import logging
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from urllib.parse import parse_qsl, unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from lapwise.session import JOB_ERRORS, error_summary, is_local
from lapwise.storage import scratch_tables

log = logging.getLogger(__name__)

URL_SETTING = "spark.lapwise.database.url"

DEFAULT_CONNECTIONS = 8

_MAX_LOAD_ATTEMPTS = 3
_PART_COLUMN = "lapwise_part"
_ROWS_PER_PART = 1_000_000
_ROWS_PER_INSERT = 10_000
_DERBY_URL_PREFIX = "jdbc:derby:"
# Derby reports a successful drop as an error with this SQL state.
_DERBY_DROPPED_SQLSTATE = "08006"


class UnusableAddress(ValueError):
    """Raised when a database URL is malformed or the connection fails."""


class MissingDatabaseUrlError(UnusableAddress):
    """Raised when no database URL is provided."""


class LoadMismatch(RuntimeError):
    """Raised when a table load does not match the expected row counts."""


def parse_jdbc_url(url: str) -> tuple[str, dict[str, str]]:
    """Parse a `postgresql://` URI or JDBC URL into a JDBC URL and connection properties."""
    if url.startswith("jdbc:"):
        return url, {}
    parsed = urlsplit(url)
    if (
        parsed.scheme.partition("+")[0] not in ("postgres", "postgresql")
        or not parsed.hostname
    ):
        raise UnusableAddress(
            "A database address must begin with jdbc: or postgresql://host."
        )
    credentials = {"user": parsed.username, "password": parsed.password}
    properties = {
        name: unquote(value) for name, value in credentials.items() if value is not None
    }
    server = parsed.netloc.rpartition("@")[2]
    jdbc_url = f"jdbc:postgresql://{server}{parsed.path or '/'}"
    return jdbc_url, dict(parse_qsl(parsed.query)) | properties


class Database:
    """Client for a JDBC URL or `postgresql://` URI. The JDBC driver must be on Spark's classpath.

    Args:
        properties: Connection properties, such as `user`, `password` and the JDBC `driver` class.
        max_connections: Maximum number of tasks that write to one table concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str | None,
        properties: Mapping[str, str] | None = None,
        max_connections: int = DEFAULT_CONNECTIONS,
    ):
        if not url or not url.strip():
            raise MissingDatabaseUrlError(
                "An address is required to mirror tables to a database."
            )
        self._spark = spark
        self._url, url_properties = parse_jdbc_url(url.strip())
        self._properties = url_properties | dict(properties or {})
        self._max_connections = max_connections
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._url)
        self._swapping = threading.Lock()

    def require_connection(self) -> None:
        """Test the connection so that a job can fail fast, before doing any work.

        Raises:
            UnusableAddress: If the connection fails. The URL is redacted from the message
                because it may contain a password.
        """
        try:
            self._connect().close()
        except Py4JJavaError as error:
            reason = error.java_exception.toString().replace(self._url, "the address")
            raise UnusableAddress(f"Cannot connect to the database: {reason}") from None

    def quote(self, name: str) -> str:
        """Quote a table or column identifier for this database's SQL dialect."""
        return self._dialect.quoteIdentifier(name)

    def read(self, table: str) -> DataFrame:
        """Read a table over a single connection."""
        return self._spark.read.jdbc(
            self._url, self.quote(table), properties=self._properties
        )

    def count_rows(self, table: str, *group_by: str) -> DataFrame:
        """Return a table's `row_count` per group, pushing the aggregation down to the database."""
        group_columns = [self.quote(column) for column in group_by]
        select_list = ", ".join(
            [*group_columns, f"COUNT(*) AS {self.quote('row_count')}"]
        )
        group_by_clause = (
            f" GROUP BY {', '.join(group_columns)}" if group_columns else ""
        )
        query = (
            f"(SELECT {select_list} FROM {self.quote(table)}{group_by_clause}) counted"
        )
        counts = self._spark.read.jdbc(self._url, query, properties=self._properties)
        return counts.withColumn("row_count", col("row_count").cast("bigint"))

    def replace(self, table: str, df: DataFrame, row_count: int) -> int:
        """Replace a table's contents with `df`, then return the verified `row_count`.

        Rows are loaded into a staging table, which is swapped with the target in a single
        transaction. Readers never see a partial table, and a failed load changes nothing.

        Rows are tagged with a partition ID and counted per partition in the database. A dropped
        connection can lose a partition, and an executor lost just after its commit can duplicate
        one. Only the affected partitions are deleted and retried.
        """
        staging_table = f"loading_{uuid.uuid4().hex}"
        repartitioned_df = df.repartition(
            max(self._max_connections, row_count // _ROWS_PER_PART)
        )
        with scratch_tables(self._spark, "database-parts") as materialize:
            # Materialize so that each partition has the same rows on every retry.
            tagged_df = materialize(
                repartitioned_df.withColumn(_PART_COLUMN, spark_partition_id())
            )
            expected_counts = dict(tagged_df.groupBy(_PART_COLUMN).count().collect())
            if (total_rows := sum(expected_counts.values())) != row_count:
                raise LoadMismatch(
                    f"There are {total_rows} rows for {table}, not {row_count}."
                )
            try:
                self._send(staging_table, tagged_df.limit(0))
                self._fill(staging_table, tagged_df, expected_counts)
                self._execute(
                    f"ALTER TABLE {self.quote(staging_table)} DROP COLUMN {self.quote(_PART_COLUMN)}"
                )
                self._swap(table, staging_table)
            finally:
                self._swap(staging_table, None)
        return row_count

    def _fill(
        self, table: str, tagged_df: DataFrame, expected_counts: Mapping[int, int]
    ) -> None:
        """Load each partition exactly once, retrying those whose row counts do not match."""
        pending_df, last_error = tagged_df, None
        for _ in range(_MAX_LOAD_ATTEMPTS):
            try:
                self._send(table, pending_df)
            except JOB_ERRORS as error:
                last_error = error
                log.warning(
                    "Sending rows to the database broke off: %s", error_summary(error)
                )
            loaded_counts = dict(self.count_rows(table, _PART_COLUMN).collect())
            mismatched_ids = sorted(
                part_id
                for part_id in expected_counts
                if loaded_counts.get(part_id) != expected_counts[part_id]
            )
            if not mismatched_ids:
                return
            log.warning(
                "%d of %d parts did not arrive exactly once.",
                len(mismatched_ids),
                len(expected_counts),
            )
            predicate = (
                f"{self.quote(_PART_COLUMN)} IN ({', '.join(map(str, mismatched_ids))})"
            )
            self._execute(f"DELETE FROM {self.quote(table)} WHERE {predicate}")
            pending_df = tagged_df.where(col(_PART_COLUMN).isin(mismatched_ids))
        raise LoadMismatch(
            "Could not load a table without lost or doubled rows."
        ) from last_error

    def _send(self, table: str, df: DataFrame) -> None:
        writer = df.write.options(
            batchsize=_ROWS_PER_INSERT, numPartitions=self._max_connections
        )
        writer.jdbc(self._url, self.quote(table), "append", self._properties)

    def _execute(self, statement: str) -> None:
        with self._swapping, closing(self._connect()) as connection:
            connection.createStatement().executeUpdate(statement)

    def _connect(self):
        java = self._spark._jvm.java
        if "driver" in self._properties:
            jdbc = self._spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self._properties["driver"])
        properties = java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        return java.sql.DriverManager.getConnection(self._url, properties)

    def _swap(self, table: str, replacement: str | None) -> None:
        """Drop `table` if it exists and rename any `replacement` to it, in one transaction."""
        with self._swapping, closing(self._connect()) as connection:
            statements = (
                [f"DROP TABLE {self.quote(table)}"]
                if _table_exists(connection, table)
                else []
            )
            if replacement:
                is_derby = self._url.startswith(_DERBY_URL_PREFIX)
                rename_sql = (
                    "RENAME TABLE {} TO {}"
                    if is_derby
                    else "ALTER TABLE {} RENAME TO {}"
                )
                statements.append(
                    rename_sql.format(self.quote(replacement), self.quote(table))
                )
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()


def _table_exists(connection, table: str) -> bool:
    # `getTables` treats the name as a LIKE pattern, in which an underscore matches any character.
    result_set = connection.getMetaData().getTables(
        None, connection.getSchema(), table, None
    )
    with closing(result_set):
        while result_set.next():
            if result_set.getString("TABLE_NAME") == table:
                return True
    return False


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by `spark.lapwise.database.url`.

    A local session without a URL falls back to an in-memory Derby database that is dropped on
    exit. It needs no server and is visible only to this process.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url or not is_local(spark):
        yield Database(spark, url)
        return

    url = f"{_DERBY_URL_PREFIX}memory:lapwise_{uuid.uuid4().hex}"
    java = spark._jvm.java
    # Derby would otherwise leave a log file in the working directory.
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    driver_manager = java.sql.DriverManager
    driver_manager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            driver_manager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise
