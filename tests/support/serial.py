"""In-memory reference implementations that process one character or row at a time."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import zip_longest

from tablewarden.schema.hostel import BOOKING_LINES, BOOKINGS, GUESTS, HOSTEL_TABLES
from tests.support.tables import read_table


def split_line(text: str) -> list[str | None] | None:
    """Split a semicolon-delimited line into fields, or return None if it is malformed."""
    fields, value, state = [], "", "start"
    for char in text.removesuffix("\r") + ";":
        if char in "\r\n":
            return None
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == ";":
            fields.append(None if state == "start" or value == "\\N" else value)
            state, value = "start", ""
        elif char == '"' and state != "bare":
            state, value = "quoted", value + ('"' if state == "closed" else "")
        elif char == '"' or state == "closed":
            return None
        else:
            state, value = "bare", value + char
    return fields if state == "start" else None


def deduplicate_and_sort(rows: list[dict]) -> list[dict]:
    """Deduplicate and sort log rows by `seq`."""
    return [row for _, row in sorted({row["seq"]: row for row in rows}.items())]


def read_valid_transfers(data_dir: str) -> tuple[dict, list[tuple]]:
    """Return the opening balances and a (seq, payer, payee, amount) tuple per valid transfer."""
    log = deduplicate_and_sort(read_table(data_dir, "account_entries"))
    entries = [entry for entry in log if entry["outcome"] == "commit"]
    opening_balances = {
        e["account_id"]: e["balance"] for e in entries if e["op"] == "upsert"
    }
    transfers = []
    for entry in (e for e in entries if e["op"] == "transfer"):
        payer = entry["account_id"]
        payee = entry["payee_id"]
        amount = entry["amount"] or 0
        if (
            amount > 0
            and payer != payee
            and None not in (opening_balances.get(payer), opening_balances.get(payee))
        ):
            transfers.append((entry["seq"], payer, payee, amount))
    return opening_balances, transfers


def settle_in_rounds(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    """Settle one transfer per payer per round.

    Return the final account rows and the (seq, round) of each rejected transfer.
    """
    opening_balances, transfers = read_valid_transfers(data_dir)
    balances = dict(opening_balances)
    queues = defaultdict(list)
    rejected = defaultdict(dict)
    for transfer in transfers:
        queues[transfer[1]].append(transfer)
    for round_number, round_transfers in enumerate(
        zip_longest(*queues.values()), start=1
    ):
        round_start_balances = dict(balances)
        for seq, payer, payee, amount in filter(None, round_transfers):
            if round_start_balances[payer] < amount:
                rejected[payer][seq] = round_number
                continue
            balances[payer] -= amount
            balances[payee] += amount
    accounts = []
    for key in opening_balances:
        rejected_rounds = rejected[key].values()
        stats = (
            len(queues[key]) - len(rejected_rounds),
            len(rejected_rounds),
            min(rejected_rounds, default=None),
        )
        accounts.append((key, opening_balances[key], balances[key], *stats))
    return accounts, [
        item
        for payer_rejections in rejected.values()
        for item in payer_rejections.items()
    ]


def settle_transfers(data_dir: str) -> tuple[list[tuple], list[int]]:
    """Settle transfers in log order and return the final account rows and each rejected `seq`."""
    opening_balances, transfers = read_valid_transfers(data_dir)
    balances = dict(opening_balances)
    settled_counts = Counter()
    rejected = {}
    for seq, payer, payee, amount in transfers:
        if balances[payer] < amount:
            rejected[seq] = payer
            continue
        balances[payer] -= amount
        balances[payee] += amount
        settled_counts[payer] += 1
    rejected_counts = Counter(rejected.values())
    accounts = [
        (
            key,
            opening_balances[key],
            balances[key],
            settled_counts[key],
            rejected_counts[key],
        )
        for key in opening_balances
    ]
    return accounts, list(rejected)


class HostelReferenceModel:
    """In-memory model of the hostel tables, stored as dicts keyed by ID.

    Replays the change log by default. If `until` is given, performs point-in-time recovery
    from the change and desk logs, up to but excluding that timestamp.
    """

    def __init__(self, data_dir: str, until: datetime | None = None) -> None:
        self.tables = {
            t.name: {r[t.id]: r for r in read_table(data_dir, t.name)}
            for t in HOSTEL_TABLES
        }
        self.bookings, self.lines = (
            self.tables["bookings"],
            self.tables["booking_lines"],
        )
        self.audit: list[tuple] = []
        self.outcomes: list[tuple] = []
        self.highest_id = max([1086, *self.bookings])
        if until:
            self._recover(data_dir, until)
        else:
            self._replay(deduplicate_and_sort(read_table(data_dir, "change_log")))

    def _recover(self, data_dir: str, until: datetime) -> None:
        change_log, desk_log = (
            deduplicate_and_sort(read_table(data_dir, log))
            for log in ("change_log", "desk_log")
        )
        events = [(row, self._handler(row)) for row in change_log] + [
            (r, self._on_desk) for r in desk_log
        ]
        for row, handler in sorted(events, key=lambda item: item[0]["seq"]):
            if handler and row["outcome"] == "commit" and row["logged_at"] < until:
                handler(row)

    def _on_desk(self, row: dict) -> None:
        table = {"guests": GUESTS, "booking_lines": BOOKING_LINES}.get(
            row["target_table"]
        )
        if table is BOOKING_LINES and row["op"] == "delete":
            self.lines.pop(row["line_id"], None)
        if not table or row["op"] not in ("insert", "update"):
            return
        rows = self.tables[table.name]
        if (row[table.id] in rows) == (row["op"] == "insert"):
            return
        if any(row[field.name] is None for field in table.fields if field.required):
            return
        for foreign_key in table.foreign_keys:
            if (key := row[foreign_key.column]) is not None and key not in self.tables[
                foreign_key.parent.name
            ]:
                return
        if (
            table is GUESTS
            or min(row["price"], row["quantity"]) >= 0 <= row["discount_pct"] <= 100
        ):
            rows[row[table.id]] = {name: row[name] for name in table.columns}

    def _replay(self, log: list[dict]) -> None:
        rolled_back_txn_ids = {
            row["txn_id"] for row in log if row["outcome"] != "commit"
        }
        for row in log:
            if row["txn_id"] in rolled_back_txn_ids:
                record_id, result = None, "rolled_back"
            elif handler := self._handler(row):
                record_id, result = handler(row)
            else:
                record_id, result = None, "unsupported"
            status_fields = (
                ("refused", result) if isinstance(result, int) else (result, None)
            )
            statement_fields = (
                row["seq"],
                row["txn_id"],
                row["target_table"],
                row["op"],
                record_id,
            )
            self.outcomes.append((*statement_fields, *status_fields))

    def _handler(self, row: dict):
        match row["target_table"], row["op"]:
            case "bookings", "insert" | "update" | "delete" | "rekey":
                return self._on_booking
            case "staff", "insert" | "update" | "delete":
                return self._on_staff
            case "guests" | "countries" | "services", "delete":
                return self._on_parent
        return None

    def _on_parent(self, row: dict) -> tuple:
        id_column = next(
            table.id for table in HOSTEL_TABLES if table.name == row["target_table"]
        )
        key = row[id_column]
        if not self.tables[row["target_table"]].pop(key, None):
            return key, "no_match"
        for child in (*self.bookings.values(), *self.lines.values()):
            if child.get(id_column) == key:
                child[id_column] = None
        return key, "applied"

    def _on_booking(self, row: dict) -> tuple:
        key, op = row["booking_id"], row["op"]
        if op != "insert" and key not in self.bookings:
            return key, "no_match"
        if op in ("insert", "update"):
            return self._write_booking(row)
        booking_lines = [
            line for line in self.lines.values() if line["booking_id"] == key
        ]
        if op == "delete":
            del self.bookings[key]
            for line in booking_lines:
                del self.lines[line["line_id"]]
            return key, "applied"
        new_key = row["new_booking_id"]
        if new_key is None:
            return key, 1048
        if new_key != key and new_key in self.bookings:
            return key, 1062
        self.bookings[new_key] = self.bookings.pop(key)
        self.highest_id = max(self.highest_id, new_key)
        for record in (self.bookings[new_key], *booking_lines):
            record["booking_id"] = new_key
        return key, "applied"

    def _write_booking(self, row: dict) -> tuple:
        key = row["booking_id"]
        if row["arrival"] and row["departure"] and row["departure"] <= row["arrival"]:
            return key, 1644
        if row["op"] == "insert" and key in self.bookings:
            return key, 1062
        for column, parent in (("guest_id", "guests"), ("country_id", "countries")):
            if row[column] is not None and row[column] not in self.tables[parent]:
                return key, 1452
        key = self.highest_id + 1 if key is None else key
        self.highest_id = max(self.highest_id, key)
        self.bookings[key] = {name: row[name] for name in BOOKINGS.columns} | {
            "booking_id": key
        }
        return key, "applied"

    def _on_staff(self, row: dict) -> tuple:
        key = row["staff_id"]
        op = row["op"]
        staff = self.tables["staff"]
        if op != "insert" and key not in staff:
            return key, "no_match"
        if op == "delete":
            if any(line["staff_id"] == key for line in self.lines.values()):
                return key, 1451
            del staff[key]
            return key, "applied"
        if key is None or row["login_name"] is None:
            return key, 1048
        values = {"login_name": row["login_name"], "secret_value": row["new_secret"]}
        timestamp_field = {"updated_at": row["logged_at"]}
        if op == "insert":
            if key in staff:
                return key, 1062
            defaults = {
                "staff_group": 1,
                "deactivated_on": date(1000, 1, 1),
                "is_active": 1,
            }
            staff[key] = {"staff_id": key} | values | timestamp_field | defaults
        elif staff[key] | values != staff[key]:
            if staff[key]["secret_value"] != row["new_secret"]:
                self.audit.append((len(self.audit) + 1, key, row["logged_at"]))
            staff[key] |= values | timestamp_field
        return key, "applied"
