"""In-memory reference model that processes requests sequentially, to validate the batch jobs."""

from datetime import date

from lendhall.schema import RUN_DATE, TABLES, UNKNOWN_COUNTRY


def deduplicate_and_sort_requests(requests: list[dict]) -> list[dict]:
    return [request for _, request in sorted({r["seq"]: r for r in requests}.items())]


class SequentialModel:
    def __init__(self, tables: dict[str, list[dict]], today: date):
        self.today = today
        self.tables = {
            name: {row[table.key]: dict(row) for row in tables[name]}
            for name, table in TABLES.items()
        }
        self.last_ids = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        self.proposed_ids = set()

    def rows(self, name: str) -> list[tuple]:
        return [
            tuple(row[c] for c in TABLES[name].columns)
            for row in self.tables[name].values()
        ]

    def find(self, name: str, column: str, value) -> list[int]:
        rows = self.tables[name].items()
        return sorted(
            key for key, row in rows if value is not None and row[column] == value
        )

    def insert(self, name: str, values: dict) -> tuple[str, int | None]:
        table = TABLES[name]
        defaults = {
            c: self.today if v is RUN_DATE else v for c, v in table.defaults.items()
        }
        row = {c: values.get(c, defaults.get(c)) for c in table.columns[1:]}
        if any(
            len((row[c] or "").rstrip(" ")) > limit for c, limit in table.limits.items()
        ):
            return "too_long", None
        row.update({c: row[c] and row[c][:limit] for c, limit in table.limits.items()})
        if any(row[c] is None for c in table.required):
            return "not_null", None
        if any(
            row[c] not in (None, *self.tables[parent])
            for c, parent in table.links.items()
        ):
            return "foreign_key", None
        if table.unique and self.find(name, table.unique, row[table.unique]):
            return "unique", None
        self.last_ids[name] += 1
        self.tables[name][self.last_ids[name]] = {table.key: self.last_ids[name], **row}
        return "ok", self.last_ids[name]

    def load(self, import_row: dict) -> tuple[str, int | None]:
        if import_row["table_name"] not in TABLES:
            return "malformed", None
        columns = TABLES[import_row["table_name"]].columns[1:]
        values = {
            c: import_row[c]
            for c in columns
            if c in (import_row["given_columns"] or [])
        }
        for column, value in values.items():
            if column.endswith("_date") and value is not None:
                try:
                    values[column] = date.fromisoformat(value)
                except ValueError:
                    return "malformed", None
        return self.insert(import_row["table_name"], values)

    def add_reader(self, request: dict) -> tuple[str, int | None]:
        return self.insert("readers", request)

    def add_book(self, request: dict) -> tuple[str, int | None]:
        limits = {"title": 200, "author_name": 100, "genre_name": 50}
        if any(
            len((request[c] or "").rstrip(" ")) > limit for c, limit in limits.items()
        ):
            return "too_long", None
        if any(request[c] is None for c in limits):
            return "not_null", None
        foreign_keys = {}
        for kind in ("author", "genre"):
            name = request[f"{kind}_name"][: limits[f"{kind}_name"]]
            if not self.find(f"{kind}s", "name", name):
                self.insert(f"{kind}s", {"name": name, "country": UNKNOWN_COUNTRY})
            foreign_keys[f"{kind}_id"] = self.find(f"{kind}s", "name", name)[0]
        return self.insert("books", {**request, **foreign_keys})

    def circulate(self, request: dict) -> tuple[str, int | None]:
        handler = {"checkout": self._lend, "return": self._take_back}.get(
            request["kind"]
        )
        status = handler(request) if handler else "bad_kind"
        return status, request["borrowing_id"] if status == "ok" else None

    def _lend(self, request: dict) -> str:
        loans = self.tables["borrowings"]
        loan_id = request["borrowing_id"]
        is_duplicate_id = loan_id in loans or loan_id in self.proposed_ids
        self.proposed_ids.add(loan_id)
        if request["book_id"] not in self.tables["books"]:
            return "book_not_found"
        if request["reader_id"] not in self.tables["readers"]:
            return "reader_not_found"
        book_loan_ids = self.find("borrowings", "book_id", request["book_id"])
        if any(loans[key]["returned"] is False for key in book_loan_ids):
            return "already_on_loan"
        if loan_id is None:
            return "not_null"
        if is_duplicate_id:
            return "unique"
        state = {
            "borrow_date": request["on_date"],
            "return_date": None,
            "returned": False,
        }
        loans[loan_id] = {**request, **state}
        self.last_ids["borrowings"] = max(self.last_ids["borrowings"], loan_id)
        return "ok"

    def _take_back(self, request: dict) -> str:
        loan = self.tables["borrowings"].get(request["borrowing_id"])
        if loan is None:
            return "loan_not_found"
        if loan["returned"] is not False:
            return "not_open"
        loan.update(returned=True, return_date=request["on_date"])
        return "ok"

    def serve(self, feeds: dict[str, list[dict]]) -> list[tuple]:
        """Process the desk feeds in seq order and return (feed, seq, status, id) per request."""
        handlers = {
            "reader_requests": self.add_reader,
            "book_requests": self.add_book,
            "circulation_log": self.circulate,
        }
        queue = [
            (feed, r)
            for feed in handlers
            for r in deduplicate_and_sort_requests(feeds.get(feed, []))
        ]
        queue.sort(key=lambda entry: entry[1]["seq"])
        return [
            (feed, request["seq"], *handlers[feed](request)) for feed, request in queue
        ]

    def _delete(self, name: str, key: int) -> None:
        del self.tables[name][key]
        for child in TABLES.values():
            for fk_column in (c for c, parent in child.links.items() if parent == name):
                for child_key in self.find(child.name, fk_column, key):
                    if name == "genres":
                        self.tables[child.name][child_key][fk_column] = None
                    else:
                        self._delete(child.name, child_key)

    def remove(self, request: dict) -> tuple[str, int, int, int]:
        """Apply a delete request; return (status, books removed, books unlinked, loans removed)."""
        kind = request["kind"]
        if kind == "book_loans":
            name = "borrowings"
            keys = self.find("borrowings", "book_id", request["book_id"])
        elif kind in ("author", "genre", "book", "reader"):
            name = f"{kind}s"
            keys = self.find(f"{kind}s", f"{kind}_id", request[f"{kind}_id"])
        else:
            return "bad_kind", 0, 0, 0
        if not keys:
            return "not_found", 0, 0, 0
        books = self.tables["books"]
        loans = self.tables["borrowings"]
        books_before = len(books)
        loans_before = len(loans)
        unlinked_count = (
            len(self.find("books", "genre_id", keys[0])) if kind == "genre" else 0
        )
        for key in keys:
            self._delete(name, key)
        return (
            "ok",
            books_before - len(books),
            unlinked_count,
            loans_before - len(loans),
        )
