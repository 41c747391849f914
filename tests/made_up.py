"""Builders for small test input tables. All names, messages and credentials are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests import plain_avro

START = datetime(2025, 3, 6)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_BYTES = pa.binary()
_TIME = pa.timestamp("us", "UTC")
_COMMIT = pa.struct(
    {"sha": _TEXT, "message": _TEXT, "author": pa.struct({"name": _TEXT})}
)
_HEADER = pa.struct({"key": _TEXT, "value": _BYTES})
_RECORD = dict(
    topic=_TEXT,
    partition_no=_INT,
    msg_offset=_LONG,
    ingest_ts=_TIME,
    msg_key=_BYTES,
    msg_value=_BYTES,
    headers=pa.list_(_HEADER),
)
_TABLE_COLUMNS = {
    "repo_events": dict(
        id=_TEXT,
        type=_TEXT,
        actor_login=_TEXT,
        repo_name=_TEXT,
        commits=pa.list_(_COMMIT),
        event_ts=_TIME,
        ingest_ts=_TIME,
    ),
    "topic_records": _RECORD,
    "avro_records": _RECORD,
    "avro_schemas": dict(
        schema_id=_LONG, event_type=_TEXT, schema_version=_INT, schema_json=_TEXT
    ),
    "feed_polls": dict(
        poll_id=_LONG,
        poller_id=_LONG,
        polled_at=_TIME,
        http_status=_INT,
        rate_remaining=_TEXT,
        rate_reset=_TEXT,
        body=_TEXT,
    ),
    "consumer_offsets": dict(
        consumer=_TEXT,
        topic=_TEXT,
        partition_no=_INT,
        next_offset=_LONG,
        committed_at=_TIME,
    ),
    "sentiment_lexicon": dict(token=_TEXT, valence=pa.float64()),
    "commit_labels": dict(label_id=_LONG, message=_TEXT, sentiment=_TEXT),
    "actor_profiles": dict(
        actor_id=_LONG, login=_TEXT, timezone=_TEXT, account_kind=_TEXT
    ),
    "repo_snapshots": dict(
        snapshot_id=_LONG,
        repo_name=_TEXT,
        fetched_at=_TIME,
        main_language=_TEXT,
        fork_of=_TEXT,
        depends_on=pa.list_(_TEXT),
    ),
    "watchlists": dict(
        team_id=_LONG, repo_name=_TEXT, added_at=_TIME, removed_at=_TIME
    ),
}


def record_schema(name: str, **fields: object) -> dict:
    """Build an Avro record schema. Each field is a type or a (type, default) tuple."""
    avro_fields = [
        (
            {"name": key, "type": spec[0], "default": spec[1]}
            if isinstance(spec, tuple)
            else {"name": key, "type": spec}
        )
        for key, spec in fields.items()
    ]
    return {"type": "record", "name": name, "fields": avro_fields}


_REPO = {
    "type": "record",
    "name": "Repo",
    "fields": [{"name": "name", "type": "string"}],
}
_BASE = dict(id="string", type="string", created_at="string", repo=_REPO)
_ACTOR = record_schema("Actor", display_login="string")
# Schema ID -> (event type, version, schema). PushEvent can be upgraded; WatchEvent cannot (long narrows to int).
SCHEMAS = {
    1: (
        "PushEvent",
        1,
        record_schema("Push", **_BASE, payload=record_schema("Payload", size="int")),
    ),
    2**31
    + 5: (
        "PushEvent",
        2,
        record_schema(
            "Push",
            actor=(["null", _ACTOR], None),
            **_BASE,
            public=("boolean", True),
            payload=record_schema(
                "Payload", ref=(["string", "null"], "main"), size="long"
            ),
        ),
    ),
    300: (
        "WatchEvent",
        1,
        record_schema("Watch", payload=record_schema("Payload", size="long"), **_BASE),
    ),
    301: (
        "WatchEvent",
        2,
        record_schema(
            "Watch",
            **_BASE,
            payload=(record_schema("Payload", size="int"), {"size": 7}),
        ),
    ),
}
LEXICON = {
    "good": 2.0,
    "bad": -2.0,
    "schön": 1.5,
    "meh": 0.0,
    "fine": 0.125,
    "Ugly": -3.0,
    "not": -0.25,
    ":-)": 1.0,
}


def at(seconds: float = 0, **offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from `START`."""
    return START + timedelta(seconds=seconds, **offset)


def event(id: str | None = "1", **fields: object) -> dict:
    """Build a `repo_events` row."""
    defaults = dict(
        type="PushEvent", actor_login="ann", repo_name="acme/api", event_ts=at()
    )
    return {"id": id, **defaults, "ingest_ts": fields.get("event_ts") or at(), **fields}


def commit(message: str | None, sha: str | None = "c1") -> dict:
    return {"sha": sha, "message": message, "author": {"name": "Ann"}}


def document(id: object = "1", **fields: object) -> dict:
    """Build a raw event in the feed's format."""
    return {
        "id": id,
        "type": "PushEvent",
        "created_at": "2025-03-06T00:00:00Z",
        "repo": {"name": "acme/api"},
        **fields,
    }


def record(offset: int, value: bytes | dict | None, **fields: object) -> dict:
    """Build a broker record, serializing a dict value as JSON."""
    body = json.dumps(value).encode() if isinstance(value, dict) else value
    defaults = dict(
        topic="code_events.PushEvent",
        partition_no=0,
        ingest_ts=at(offset % 1000),
        msg_key=b"PushEvent",
    )
    return {**defaults, "msg_offset": offset, "msg_value": body, **fields}


def poll(poll_id: int, elements: list, **fields: object) -> dict:
    """Build a `feed_polls` row, defaulting to a successful response."""
    defaults = dict(
        poller_id=1, polled_at=at(poll_id), http_status=200, body=json.dumps(elements)
    )
    return {"poll_id": poll_id, **defaults, **fields}


def create_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(_TABLE_COLUMNS[name]))


def create_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from the rows using the named table's schema."""
    return spark.createDataFrame(create_arrow_table(name, rows))


def append_file(table_dir: Path, name: str, rows: list[dict]) -> str:
    """Write the rows to a new Parquet file in `table_dir` using the named table's schema."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir`. Tables that are not provided are written empty."""
    for name in _TABLE_COLUMNS:
        for part in range(files):
            append_file(
                data_dir / f"{name}.parquet", name, tables.get(name, [])[part::files]
            )
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from `data_dir` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_non_null_events(data_dir: str, *columns: str) -> list[dict]:
    """Read the `repo_events` rows that are non-null in all the given columns."""
    return [
        row
        for row in read_rows(data_dir, "repo_events")
        if all(row[name] is not None for name in columns)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables with low-cardinality keys and timestamps to force ties, boundary values and duplicates."""
    gen = _EdgeCaseGenerator(seed)
    tables = {
        "repo_events": gen.with_repeats(
            [gen.event() for _ in range(900)] + gen.bursts()
        ),
        "topic_records": gen.with_repeats(gen.log(350, gen.topic_value)),
        "avro_records": gen.with_repeats(
            gen.log(200, lambda _: gen.damaged(gen.avro_frame()))
        ),
        "avro_schemas": schema_rows(),
        "feed_polls": [gen.poll(poll_id) for poll_id in range(70)],
        "consumer_offsets": gen.with_repeats([gen.position() for _ in range(30)]),
        "sentiment_lexicon": [
            {"token": token, "valence": valence} for token, valence in LEXICON.items()
        ],
        "commit_labels": [gen.rating(label_id) for label_id in range(-20, 60)],
        "actor_profiles": [gen.profile(actor_id) for actor_id in range(-5, 30)],
        "repo_snapshots": [gen.snapshot(snapshot_id) for snapshot_id in range(30)],
        "watchlists": gen.with_repeats([gen.watch() for _ in range(50)]),
    }
    tables["topic_records"] += gen.with_repeats(
        [gen.item_step(offset) for offset in range(150)]
    )
    return {name: gen.sample(rows, len(rows)) for name, rows in tables.items()}


def schema_rows() -> list[dict]:
    return [
        dict(
            schema_id=schema_id,
            event_type=event_type,
            schema_version=version,
            schema_json=json.dumps(schema),
        )
        for schema_id, (event_type, version, schema) in SCHEMAS.items()
    ]


class _EdgeCaseGenerator(random.Random):
    ACTORS = (
        ["ann"] * 6
        + ["Ann", "ann ", "", "zoë", "ｚ", "😀", "acme/api"]
        + [f"dev{n}" for n in range(10)]
    )
    REPOS = ["acme/api"] * 6 + [
        "ACME/API",
        "acme/api ",
        "acme/web",
        "acme/x/y",
        "solo",
        "",
        "/root",
        "é/ü",
        "z/😀",
    ]
    TYPES = ["PushEvent"] * 4 + ["WatchEvent", "ForkEvent", "PullRequestEvent"] * 2
    TYPES += ["IssuesEvent", "ReleaseEvent", "pushevent", "Pü sh/..=", ""]
    TOPICS = ["code_events.PushEvent"] * 6 + [
        "code_events.WatchEvent",
        "code_events_dlq",
    ] * 2
    TOPICS += [
        "code_events.unknown",
        "code_events.PushEvent.retry",
        "code_events.",
        "code_eventsXA",
        "probe",
    ]
    WORDS = [*LEXICON, "GOOD", "very", "so", "isn't", "never", "fix"]
    WORDS += ["!", "!!!", "\n", '"', "\\", "日本", "😀", "good2bad"]
    # Fake credentials for testing.
    LEAKS = [
        "token=" + "a" * 16,
        "my_SECRET : '" + "B-" * 9,
        "api_key=short",
        "password=password=" + "c" * 20,
    ]
    JSON_VALUES = [None, "", "1", "{}", "null", 1, False, [], {}]
    # Seconds since midnight at or near window, gap and tolerance boundaries.
    EDGES = [
        0,
        0.000001,
        10,
        30,
        60,
        60.000001,
        120,
        299.999999,
        300,
        600,
        1800,
        1800.000001,
        3600,
        4200,
        86399.999999,
    ]

    def maybe(self, value: object, probability: float = 0.93) -> object:
        return value if self.random() < probability else None

    def some(self, choices: list) -> object:
        return self.maybe(self.choice(choices))

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 6)

    def moment(self) -> datetime:
        return at(
            self.choice(self.EDGES),
            days=self.choice([-6, 0, 1, 1, 3]),
            hours=self.choice([0, 0, 0, 1, 7]),
        )

    def message(self) -> str | None:
        words = self.choices(self.WORDS, k=self.randrange(7)) + self.choices(
            self.LEAKS, k=self.random() < 0.1
        )
        return self.maybe(" ".join(words))

    def commits(self) -> list | None:
        shas = ["", *(f"sha{n}" for n in range(60))]
        return self.maybe(
            [
                self.maybe(commit(self.message(), self.some(shas)))
                for _ in range(self.randrange(4))
            ],
            0.7,
        )

    def event(self) -> dict:
        event_ts = self.moment()
        return event(
            self.some(["", *map(str, range(500))]),
            type=self.some(self.TYPES),
            actor_login=self.some(self.ACTORS),
            repo_name=self.some(self.REPOS),
            commits=self.commits(),
            event_ts=self.maybe(event_ts),
            ingest_ts=event_ts
            + timedelta(seconds=self.choice([-0.0005, -90, *self.EDGES])),
        )

    def bursts(self) -> list[dict]:
        """Generate fork and star events from many accounts on a few repositories within minutes."""
        return [
            event(
                f"burst{n}",
                type=event_type,
                actor_login=actor,
                repo_name=f"hot/{n}",
                event_ts=at(seconds, days=1),
            )
            for n in range(6)
            for event_type in ("ForkEvent", "WatchEvent")
            for actor, seconds in zip(
                self.sample(self.ACTORS, 13), self.choices(self.EDGES[:9], k=13)
            )
        ]

    def document(self) -> dict:
        event_id = self.randrange(5, 150)
        timestamps = [
            self.moment().isoformat() + zone
            for zone in ["Z"] * 12 + ["+05:30", "-03:00", ""]
        ]
        fields = {
            "id": self.choice(
                [str(event_id)] * 12
                + [event_id, f"00{event_id}", "", "word", "9" * 38, "9" * 39]
            ),
            "type": self.choice(self.TYPES),
            "created_at": self.choice(
                [*timestamps, "2025-02-30T00:00:00Z", "2025-03-06 00:00:00Z", 17]
            ),
            "actor": self.choice(
                [{"id": 7, "display_login": self.some(self.ACTORS)}] * 20 + ["ann", []]
            ),
            "repo": {"name": self.some(self.REPOS)},
            "payload": {
                "commits": self.choice(
                    [self.commits()] * 20 + ["none", [1], [{"author": "Ann"}]]
                ),
                "size": self.choice(
                    [0, 1, -65, 64, 2**31 - 1, 2**31, 2**63, "3", 1.5, True]
                ),
                self.choice(["ref", "Ref", "a.b", "", 'q"']): self.choice(
                    self.JSON_VALUES
                ),
            },
            "public": self.choice([True, False, False, "true"]),
        }
        return {
            name: self.maybe(value, 0.98)
            for name, value in fields.items()
            if self.random() < 0.97
        }

    def item_step(self, offset: int) -> dict:
        """Generate an issue or pull request record for a repository that is renamed back and forth."""
        content = document(
            f"step{offset}",
            type=self.choice(
                [
                    "IssuesEvent",
                    "IssueCommentEvent",
                    "PullRequestEvent",
                    "PullRequestReviewEvent",
                ]
            ),
            created_at=f"{at(self.choice(self.EDGES), days=self.randrange(2)).isoformat()}Z",
            actor={"display_login": self.maybe(self.choice(["ann", "bob", ""]), 0.8)},
            repo={
                "id": self.some([1, "1", 2, 3, 4, "", " 1"]),
                "name": self.some(["acme/api"] * 5 + ["acme/web", ""]),
            },
            payload={
                "number": self.some([1, 1, "01", 2, 2, "x", -1, "9" * 19]),
                "action": self.some(["opened", "closed", "Opened"]),
                "body": "long " * self.choice([0] * 20 + [4_000]),
            },
        )
        topic = self.choice(["code_events.IssuesEvent"] * 9 + ["code_events.Issües"])
        return record(
            offset,
            content,
            topic=topic,
            ingest_ts=self.moment(),
            headers=self.headers(),
        )

    def avro_frame(self) -> bytes:
        schema_id = self.choice(list(SCHEMAS))
        while True:
            try:
                return plain_avro.frame(
                    schema_id, plain_avro.encode(SCHEMAS[schema_id][2], self.document())
                )
            except ValueError:
                continue

    def damaged(self, value: bytes) -> bytes | None:
        pos = self.randrange(len(value))
        corrupted = [
            None,
            b"",
            value[:3],
            value[:pos],
            value[:pos] + b"\xff" + value[pos + 1 :],
            b"[" + value + b"]",
        ]
        return self.choice([value] * 20 + corrupted)

    def topic_value(self, topic: str) -> bytes | None:
        content = self.document()
        if topic.endswith("_dlq"):
            original = self.choice([content] * 8 + [json.dumps(content), None])
            content = {
                "original": original,
                "reason": self.some(["timeout", "refused"]),
                "ts": 1,
            }
        json_bytes = json.dumps(content, ensure_ascii=self.random() < 0.5).encode()
        edge_cases = [
            b" " + json_bytes,
            self.avro_frame() + b"!",
            self.avro_frame()[5:],
        ]
        return self.damaged(self.choice([json_bytes] * 8 + edge_cases))

    def headers(self) -> list | None:
        def make_traceparent() -> bytes:
            trace_id = self.choice("aab0C") * 32
            span_id = self.choice("11230") * 16
            return f"00-{trace_id}-{span_id}-{self.choice(['00', '01', '0b', 'fe'])}".encode()

        items = [
            {
                "key": "traceparent",
                "value": self.some(
                    [make_traceparent()] * 9 + [make_traceparent() + b"\n"]
                ),
            }
            for _ in range(3)
        ]
        items += [
            {
                "key": self.some(["a", "B", "", "TraceParent"]),
                "value": self.some([b" x ", b"\xff", b""]),
            }
        ]
        return self.maybe([self.some(items) for _ in range(self.randrange(4))])

    def log(self, count: int, value_factory) -> list[dict]:
        offsets = self.sample(range(2**16 - count, 2**16 + count), count)
        return [
            record(
                offset,
                value_factory(topic),
                topic=topic,
                partition_no=self.choice([0, 0, 1]),
                ingest_ts=self.moment(),
                headers=self.headers(),
            )
            for offset, topic in zip(offsets, self.choices(self.TOPICS, k=count))
        ]

    def poll(self, poll_id: int) -> dict:
        invalid_elements = [
            None,
            7,
            "",
            "text",
            json.dumps(document("77")),
            [document("78")],
        ]
        elements = [
            self.choice([self.document()] * 50 + invalid_elements)
            for _ in range(self.randrange(9))
        ]
        body = json.dumps(elements)
        polled_at = self.moment() + timedelta(days=self.choice([0, 0, 0, 4]))
        return poll(
            poll_id,
            elements,
            poller_id=self.choice([1, 1, 2]),
            polled_at=polled_at,
            http_status=self.some([200] * 12 + [304, 500]),
            rate_remaining=self.some(["0", "1", "2", "-1", "x", "1\n"]),
            rate_reset=self.some(
                [
                    str(int((polled_at - datetime(1970, 1, 1)).total_seconds()) + 30),
                    "5",
                    "9" * 13,
                ]
            ),
            body=self.some([body] * 20 + [body[:-1], "{}", ""]),
        )

    def position(self) -> dict:
        return dict(
            consumer=self.choice(["ingest", "metrics"]),
            topic=self.choice(self.TOPICS),
            partition_no=self.randrange(3),
            next_offset=2**16 + self.randrange(-400, 450),
            committed_at=self.moment(),
        )

    def rating(self, label_id: int) -> dict:
        sentiment = self.some(["positive", "negative", "negative", "Neutral"])
        return dict(label_id=label_id, message=self.message(), sentiment=sentiment)

    def profile(self, actor_id: int) -> dict:
        zones = ["America/New_York", "Asia/Kathmandu"] * 3 + [
            "",
            "UTC",
            "+02:00",
            "Europe/Atlantis",
            "asia/tokyo",
        ]
        kind = self.some(["human", "human", "bot", "Bot"])
        return dict(
            actor_id=actor_id,
            login=self.choice(self.ACTORS),
            timezone=self.some(zones),
            account_kind=kind,
        )

    def snapshot(self, snapshot_id: int) -> dict:
        repo_names = [*self.REPOS[4:], "hot/1", "gone/away"]
        return dict(
            snapshot_id=snapshot_id,
            repo_name=self.choice(repo_names[:-1]),
            fetched_at=self.choice([self.moment(), at(days=1)]),
            main_language=self.some(["Go", "Rust", ""]),
            fork_of=self.maybe(self.choice(repo_names), 0.7),
            depends_on=self.maybe(
                [self.some(repo_names) for _ in range(self.randrange(4))]
            ),
        )

    def watch(self) -> dict:
        return dict(
            team_id=self.randrange(5),
            repo_name=self.choice(self.REPOS),
            added_at=self.moment(),
            removed_at=self.maybe(self.moment(), 0.85),
        )
