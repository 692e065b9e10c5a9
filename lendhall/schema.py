"""Schemas and constraints of the five stored tables, and schemas of the request feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
FLAG = BooleanType()

# Sentinel for a column that defaults to the run date.
RUN_DATE = object()

# Placeholder country ("unknown") for an author created from a name only.
UNKNOWN_COUNTRY = "Неизвестно"


def columns(**types: DataType) -> StructType:
    """Build a schema in which every column is nullable, since files enforce no constraints."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Table:
    """Definition of a stored table. The first column is the generated primary key.

    Attributes:
        required: NOT NULL columns, excluding the primary key.
        limits: Maximum length of each text column, in code points.
        unique: The column with a unique constraint, other than the primary key.
        links: Foreign keys, mapping each column to the table whose primary key of the same name
            it references.
        defaults: Default values for columns that an incoming row omits.
    """

    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    limits: Mapping[str, int] = field(default_factory=dict)
    unique: str | None = None
    links: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


AUTHORS = Table(
    "authors",
    columns(author_id=BIGINT, name=TEXT, birth_year=INT, country=TEXT),
    required=("name",),
    limits={"name": 100, "country": 50},
)
GENRES = Table(
    "genres",
    columns(genre_id=BIGINT, name=TEXT),
    required=("name",),
    limits={"name": 50},
    unique="name",
)
BOOKS = Table(
    "books",
    columns(
        book_id=BIGINT,
        title=TEXT,
        author_id=BIGINT,
        genre_id=BIGINT,
        year_published=INT,
        pages=INT,
        isbn=TEXT,
    ),
    required=("title",),
    limits={"title": 200, "isbn": 20},
    unique="isbn",
    links={"author_id": "authors", "genre_id": "genres"},
)
READERS = Table(
    "readers",
    columns(
        reader_id=BIGINT, full_name=TEXT, email=TEXT, phone=TEXT, registration_date=DATE
    ),
    required=("full_name",),
    limits={"full_name": 100, "email": 100, "phone": 20},
    unique="email",
    defaults={"registration_date": RUN_DATE},
)
BORROWINGS = Table(
    "borrowings",
    columns(
        borrowing_id=BIGINT,
        book_id=BIGINT,
        reader_id=BIGINT,
        borrow_date=DATE,
        return_date=DATE,
        returned=FLAG,
    ),
    links={"book_id": "books", "reader_id": "readers"},
    defaults={"borrow_date": RUN_DATE, "returned": False},
)

# In dependency order: parent tables precede the tables that reference them.
TABLES = {table.name: table for table in (AUTHORS, GENRES, BOOKS, READERS, BORROWINGS)}

# In every feed, seq numbers the requests in arrival order; rows with the same seq are duplicates.
FEEDS = {
    "circulation_log": columns(
        seq=BIGINT,
        kind=TEXT,
        borrowing_id=BIGINT,
        book_id=BIGINT,
        reader_id=BIGINT,
        on_date=DATE,
        desk_time=TimestampNTZType(),
    ),
    "book_requests": columns(
        seq=BIGINT,
        title=TEXT,
        author_name=TEXT,
        genre_name=TEXT,
        year_published=INT,
        pages=INT,
    ),
    "reader_requests": columns(seq=BIGINT, full_name=TEXT, email=TEXT, phone=TEXT),
    "delete_requests": columns(
        seq=BIGINT,
        kind=TEXT,
        author_id=BIGINT,
        genre_id=BIGINT,
        book_id=BIGINT,
        reader_id=BIGINT,
    ),
    "search_requests": columns(seq=BIGINT, kind=TEXT, term=TEXT),
    "import_rows": columns(
        seq=BIGINT,
        table_name=TEXT,
        given_columns=ArrayType(TEXT),
        name=TEXT,
        birth_year=INT,
        country=TEXT,
        title=TEXT,
        author_id=BIGINT,
        genre_id=BIGINT,
        year_published=INT,
        pages=INT,
        isbn=TEXT,
        full_name=TEXT,
        email=TEXT,
        phone=TEXT,
        registration_date=TEXT,
        book_id=BIGINT,
        reader_id=BIGINT,
        borrow_date=TEXT,
        return_date=TEXT,
        returned=FLAG,
    ),
}
