"""A small synthetic forum dataset covering the edge cases that the table constraints allow.

Any optional value can be null. Timestamps tie, fall on boundaries or reflect clock errors. IDs
can be zero, negative, very large or dangling. Posts form chains and cycles, and hot keys account
for a third of a table. Only IDs and required columns are guaranteed to be valid.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa

from forumlake.sources.forum import TABLE_SPECS
from tests.support import append_table_file, write_forum

HOT_USER, HOT_POST = 9, 21
USER_IDS = [*range(-1, 30), 2**40]
POST_IDS = [*range(-2, 260), 2**41]

BOUNDARY_TIMESTAMPS = [
    timestamp + timedelta(microseconds=offset)
    for offset in (-1, 0, 1)
    for timestamp in (
        *(
            datetime(year, 1, 1)
            for year in (2000, 2005, 2010, 2012, 2015, 2020, 2022, 2025)
        ),
        datetime(2020, 2, 29, 12),
        datetime(2021, 7, 1),
        datetime(2022, 3, 13, 2, 30),
        datetime(2022, 5, 1),
        datetime(2022, 7, 1),
        datetime(2021, 6, 5, 6, 39, 59, 280_000),
        datetime(2022, 6, 5, 6, 39, 59, 280_000),
    )
]
TEXTS = [
    "",
    " padded ",
    'a "quoted", text',
    "back\\slash\\",
    "two\r\nlines\n",
    "🙂é",
    "null",
    "x",
]
TAG_STRINGS = [
    "<a><b>",
    "<b><a><a>",
    "<A><a ><c>",
    "<<a>><>",
    "<c><d><e",
    "",
    "<a><b><c><d>",
    "<e\n><a>",
]
NUMBER_STRINGS = [
    "2",
    " 2 ",
    "+1",
    "-7",
    "007",
    "",
    "1.0",
    "1e3",
    "\t1",
    "1\n",
    "１２",
    "40000",
    "9" * 12,
]
DATE_STRINGS = [
    "2022-06-21 17:05:09",
    "2020-02-29 00:00:00",
    "2022-02-30 10:00:00",
    "2022-06-21T17:05:09",
    "2022-06-21 24:00:00",
    " 2022-06-21 17:05:09",
    "2022-06-21",
    "",
]


class _RecordGenerator(Random):
    def time(self) -> datetime:
        draw = self.random()
        if draw < 0.12:
            return self.choice(BOUNDARY_TIMESTAMPS)
        if draw < 0.4:
            return datetime(2007, 1, 1) + timedelta(days=self.randrange(5500))
        hours = self.choice([0, 11, 12])
        return datetime(2021, 6, 1) + timedelta(
            days=3 * self.randrange(130), hours=hours
        )

    def user(self) -> int:
        return HOT_USER if self.random() < 0.35 else self.choice([*USER_IDS, 777])

    def post(self) -> int:
        return HOT_POST if self.random() < 0.35 else self.choice([*POST_IDS, 888, 889])

    def rows(
        self, table_name: str, keys, make_record, copies: float = 0.0
    ) -> list[dict]:
        """Generate a record per key, nulling some optional values and duplicating some records."""
        spec = TABLE_SPECS[table_name]
        optional_cols = {column.name for column in spec.columns if not column.required}
        records = []
        for key in keys:
            fields = make_record(key).items()
            record = {
                k: v
                for k, v in fields
                if k not in optional_cols or self.random() > 0.05
            }
            records += [{spec.key[0]: key, **record}] * (
                2 if self.random() < copies else 1
            )
        self.shuffle(records)
        return records

    def a_user(self, _: int) -> dict:
        return {
            "lastaccessdate": self.time(),
            "displayname": self.choice([*TEXTS, "n" * 41]),
        }

    def a_badge(self, _: int) -> dict:
        return {"userid": self.user(), "name": self.choice(TEXTS + TAG_STRINGS)}

    def a_post(self, key: int) -> dict:
        is_question = key == HOT_POST or self.random() < 0.4
        parent_id = (
            0
            if is_question
            else self.choice([key, key - 1, key - 1, key + 1, self.post()])
        )
        return {
            "posttypeid": 1 if is_question else self.choice([1, 2, 2, 2, 2, 13]),
            "parentid": parent_id,
            "acceptedanswerid": self.choice([0, self.post(), self.choice(POST_IDS)]),
            "creationdate": self.time(),
            "lastactivitydate": self.time(),
            "owneruserid": self.user(),
            "lasteditoruserid": self.user(),
            "score": self.randrange(-3, 5),
            "viewcount": self.randrange(990, 1010),
            "commentcount": self.randrange(3),
            "title": self.choice([*TEXTS, "🙂" * 250, "t" * 251]),
            "body": self.choice(TEXTS),
            "tags": self.choice(TAG_STRINGS),
        }

    def a_reaction(self, _: int) -> dict:
        return {
            "postid": self.post(),
            "userid": self.user(),
            "creationdate": self.time(),
        }

    def a_change(self, key: int) -> dict:
        type_id = self.choice([1, 2, 3, 4, 5, 5, 5, 6, 10, 10, 11, 11, 24, 99])
        return {
            **self.a_reaction(key),
            "posthistorytypeid": type_id,
            "text": self.choice(TEXTS),
        }

    def a_delivery(self, key: int) -> dict:
        """Generate a post feed record.

        Ten batches are tiny, so that some are valid and some conflict only with each other.
        """
        is_small_batch = key < 30
        return {
            **self.a_post(key),
            "loaddate": date(
                2022, 6, 1 + key // 3 if is_small_batch else self.randrange(20, 23)
            ),
            "id": (
                self.randrange(1000, 1030)
                if is_small_batch
                else self.choice([self.post(), None, 1001])
            ),
            "closeddate": self.choice(DATE_STRINGS + [None] * 8),
            **{
                c: self.choice(NUMBER_STRINGS + ["1"] * 20)
                for c in ("posttypeid", "score", "viewcount")
            },
        }

    def a_node(self, depth: int) -> dict:
        node = {
            "Node Type": self.choice(
                ["Sort", "Sort", "Incremental Sort", "sort", "Hash"]
            ),
            "Plan Rows": self.choice(
                [0, 1, 10239, 2**20, 2**20 + 1, 2**33, 2**50, 2**62]
            ),
            "Plan Width": self.choice([0, 1, 64, 1000]),
            "Startup Cost": self.choice([0, 0.25, 1e10]),
            "Total Cost": 12345678.1,
            "Sort Method": "quicksort",
            "Sort Space Type": self.choice(["Disk", "Memory", "disk", None]),
            "Sort Space Used": self.randrange(500),
            "Workers": [
                {"Node Type": "Sort", "Sort Space Type": "Disk", "Plans": [{}]}
            ],
            "Filter": '{"Node Type": "Sort", "Plans": [',
            "Plans": [
                self.a_node(depth - 1) for _ in range(self.randrange(3) if depth else 0)
            ],
        }
        return dict(self.sample(list(node.items()), len(node) - self.randrange(2)))

    def a_log_entry(self, _: int) -> dict:
        roots = self.sample(
            [{"Plan": self.a_node(3)} for _ in range(4)] + [{}], self.randint(1, 2)
        )
        plan = json.dumps(roots, indent=self.choice([None, 1]))
        malformed_plans = [
            plan[:-5],
            plan + "]",
            plan + " x",
            json.dumps(roots[0]),
            "[]",
            "",
            "7",
        ]
        return {
            "runid": self.randrange(25),
            "grouping": self.choice(["G1", "G2", "G3", "G5", "g1"]),
            "plan_type": self.choice(["estimated", "actual"] * 4 + ["Actual"]),
            "plan": plan if self.random() < 0.8 else self.choice(malformed_plans),
            "creationdate": self.time(),
        }


def write_edge_case_forum(data_dir: Path, seed: int = 1) -> str:
    gen = _RecordGenerator(seed)
    write_order_tables(data_dir, gen, size=40)
    return write_forum(
        data_dir,
        users=gen.rows("users", USER_IDS, gen.a_user),
        posts=gen.rows("posts", POST_IDS, gen.a_post),
        postcomments=gen.rows("postcomments", range(400), gen.a_change),
        votes=gen.rows("votes", range(600), gen.a_reaction),
        badges=gen.rows("badges", range(90), gen.a_badge),
        postlinks=gen.rows(
            "postlinks",
            range(120),
            lambda _: {"postid": gen.post(), "relatedpostid": gen.post()},
        ),
        tags=gen.rows(
            "tags",
            range(80),
            lambda key: {
                "tagname": gen.choice(TEXTS),
                "count": key,
                "isrequired": key % 2 == 0,
                "wikipostid": gen.post(),
                "excerptpostid": gen.post(),
            },
        ),
        posthistory=gen.rows("posthistory", range(3000), gen.a_change, copies=0.1),
        posttypes=gen.rows(
            "posttypes", range(1, 9), lambda key: {"type": f"post {key}"}
        ),
        posthistorytypes=gen.rows(
            "posthistorytypes", range(1, 27), lambda n: {"type": str(n)}
        ),
        post_feed=gen.rows("post_feed", range(300), gen.a_delivery, copies=0.05),
        exec_plans=gen.rows("exec_plans", range(200), gen.a_log_entry),
    )


def write_order_tables(data_dir: Path, rng: Random, size: int) -> None:
    """Write key-only order tables with null and dangling foreign keys and duplicate line items."""
    tables = {
        "region": ("r_regionkey", []),
        "nation": ("n_nationkey", ["n_regionkey"]),
        "customer": ("c_custkey", ["c_nationkey"]),
        "supplier": ("s_suppkey", ["s_nationkey"]),
        "orders": ("o_orderkey", ["o_custkey"]),
        "lineitem": (None, ["l_orderkey", "l_suppkey"]),
    }
    fk_values = [None, size, *range(size), *[0] * (size // 3)]
    for name, (primary_key, foreign_keys) in tables.items():
        columns = {primary_key: range(size)} if primary_key else {}
        columns |= {
            fk: rng.choices(fk_values, k=size if primary_key else 5 * size)
            for fk in foreign_keys
        }
        append_table_file(
            data_dir,
            name,
            pa.table({c: pa.array(v, pa.int64()) for c, v in columns.items()}),
        )
