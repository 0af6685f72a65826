"""JDBC connection settings and helpers."""

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Database:
    """A JDBC URL, connection properties such as `user`, and the maximum number of connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def dialect(self) -> str:
        """The URL's subprotocol, such as 'postgresql' or 'mysql'."""
        return self.url.split(":")[1]

    @property
    def speaks_mysql(self) -> bool:
        """Whether this is MySQL or a MySQL-compatible database, such as TiDB."""
        return self.dialect in ("mysql", "mariadb")

    def quote(self, column: str) -> str:
        """Quote a column name as a SQL identifier, preserving its case."""
        quote_char = "`" if self.speaks_mysql else '"'
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    @property
    def options(self) -> dict[str, str]:
        """Connection options for Spark's JDBC reader and writer."""
        return {"url": self.url, **self.properties}

    @contextmanager
    def statement(self, spark: SparkSession) -> Iterator[Any]:
        """Yield a JDBC statement on a dedicated connection, to run SQL directly on the database."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        driver_manager = spark._jvm.java.sql.DriverManager
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement
