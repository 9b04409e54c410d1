"""Forum table schemas: column types, required columns, length limits, defaults and keys."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from forumlake.sources.specs import ColumnSpec, ForeignKey, TableSpec

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
BOOLEAN = BooleanType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()

ID_COLUMN = ColumnSpec("id", BIGINT, required=True)

USERS = TableSpec(
    "users",
    (
        ID_COLUMN,
        ColumnSpec("reputation", INT),
        ColumnSpec("creationdate", TIME),
        ColumnSpec("displayname", TEXT, limit=40),
        ColumnSpec("lastaccessdate", TIME),
        ColumnSpec("websiteurl", TEXT, limit=200),
        ColumnSpec("location", TEXT, limit=100),
        ColumnSpec("aboutme", TEXT),
        ColumnSpec("views", INT),
        ColumnSpec("upvotes", INT),
        ColumnSpec("downvotes", INT),
        ColumnSpec("profileimageurl", TEXT, limit=200),
        ColumnSpec("emailhash", TEXT, limit=32),
        ColumnSpec("accountid", BIGINT),
    ),
)

POSTS = TableSpec(
    "posts",
    (
        ID_COLUMN,
        ColumnSpec("posttypeid", SMALLINT, required=True),
        ColumnSpec("acceptedanswerid", BIGINT),
        ColumnSpec("parentid", BIGINT),
        ColumnSpec("creationdate", TIME, required=True),
        ColumnSpec("deletiondate", TIME),
        ColumnSpec("score", INT),
        ColumnSpec("viewcount", INT),
        ColumnSpec("body", TEXT),
        ColumnSpec("owneruserid", BIGINT, default=0),
        ColumnSpec("ownerdisplayname", TEXT, limit=40),
        ColumnSpec("lasteditoruserid", BIGINT),
        ColumnSpec("lasteditordisplayname", TEXT, limit=40),
        ColumnSpec("lasteditdate", TIME),
        ColumnSpec("lastactivitydate", TIME),
        ColumnSpec("title", TEXT, limit=250),
        ColumnSpec("tags", TEXT, limit=250),
        ColumnSpec("answercount", INT),
        ColumnSpec("commentcount", INT),
        ColumnSpec("favoritecount", INT),
        ColumnSpec("closeddate", TIME),
        ColumnSpec("communityowneddate", TIME),
        ColumnSpec("contentlicense", TEXT, limit=12),
    ),
)

COMMENTS = TableSpec(
    "postcomments",
    (
        ID_COLUMN,
        ColumnSpec("postid", BIGINT),
        ColumnSpec("score", INT),
        ColumnSpec("text", TEXT, limit=600),
        ColumnSpec("creationdate", TIME),
        ColumnSpec("userdisplayname", TEXT, limit=40),
        ColumnSpec("userid", BIGINT),
        ColumnSpec("contentlicense", TEXT, limit=12),
    ),
)

VOTES = TableSpec(
    "votes",
    (
        ID_COLUMN,
        ColumnSpec("postid", BIGINT),
        ColumnSpec("votetypeid", SMALLINT),
        ColumnSpec("userid", BIGINT),
        ColumnSpec("creationdate", TIME),
        ColumnSpec("bountyamount", INT),
    ),
)

BADGES = TableSpec(
    "badges",
    (
        ID_COLUMN,
        ColumnSpec("userid", BIGINT),
        ColumnSpec("name", TEXT, limit=50),
        ColumnSpec("date", TIME),
        ColumnSpec("class", SMALLINT),
    ),
)

LINKS = TableSpec(
    "postlinks",
    (
        ID_COLUMN,
        ColumnSpec("creationdate", TIME),
        ColumnSpec("postid", BIGINT),
        ColumnSpec("relatedpostid", BIGINT),
        ColumnSpec("linktypeid", SMALLINT),
    ),
)

TAGS = TableSpec(
    "tags",
    (
        ID_COLUMN,
        ColumnSpec("tagname", TEXT, required=True, limit=35),
        ColumnSpec("count", INT, required=True),
        ColumnSpec("excerptpostid", BIGINT),
        ColumnSpec("wikipostid", BIGINT),
        ColumnSpec("ismoderatoronly", BOOLEAN),
        ColumnSpec("isrequired", BOOLEAN),
    ),
)

HISTORY = TableSpec(
    "posthistory",
    (
        ID_COLUMN,
        ColumnSpec("posthistorytypeid", INT),
        ColumnSpec("postid", BIGINT),
        ColumnSpec("revisionguid", TEXT),
        ColumnSpec("creationdate", TIME),
        ColumnSpec("userid", BIGINT),
        ColumnSpec("userdisplayname", TEXT, limit=40),
        ColumnSpec("comment", TEXT),
        ColumnSpec("text", TEXT),
    ),
)

POST_TYPES = TableSpec("posttypes", (ID_COLUMN, ColumnSpec("type", TEXT)))

HISTORY_TYPES = TableSpec("posthistorytypes", (ID_COLUMN, ColumnSpec("type", TEXT)))

FEED = TableSpec(
    "post_feed",
    (
        ColumnSpec("feedid", BIGINT, required=True),
        ColumnSpec("loaddate", DATE, required=True),
        ColumnSpec("id", BIGINT),
        ColumnSpec("posttypeid", TEXT),
        ColumnSpec("acceptedanswerid", BIGINT),
        ColumnSpec("parentid", BIGINT),
        ColumnSpec("creationdate", TIME),
        ColumnSpec("lastactivitydate", TIME),
        ColumnSpec("owneruserid", BIGINT),
        ColumnSpec("score", TEXT),
        ColumnSpec("viewcount", TEXT),
        ColumnSpec("closeddate", TEXT),
        ColumnSpec("title", TEXT),
        ColumnSpec("tags", TEXT),
        ColumnSpec("body", TEXT),
    ),
    key=("feedid",),
)

PLAN_LOG = TableSpec(
    "exec_plans",
    (
        ID_COLUMN,
        ColumnSpec("runid", BIGINT),
        ColumnSpec("grouping", TEXT),
        ColumnSpec("plan_type", TEXT, limit=20),
        ColumnSpec("plan", TEXT),
        ColumnSpec("creationdate", TIME),
    ),
)

CORE_SPECS = (USERS, POSTS, COMMENTS, VOTES, BADGES, LINKS, TAGS)
TABLE_SPECS = {
    spec.name: spec
    for spec in (*CORE_SPECS, HISTORY, POST_TYPES, HISTORY_TYPES, FEED, PLAN_LOG)
}

CORE_TABLES = tuple(spec.name for spec in CORE_SPECS)
POST_TABLES = ("posts", "postcomments", "votes", "postlinks", "tags")
ACTIVITY_TABLES = ("posts", "postcomments", "votes")

USER_FOREIGN_KEYS = (
    ForeignKey("badges", ("userid",), "users"),
    ForeignKey("postcomments", ("userid",), "users"),
    ForeignKey("posts", ("owneruserid",), "users"),
    ForeignKey("votes", ("userid",), "users"),
)

# Listed in the order in which retention deletes are applied.
KEYS_TO_POSTS = (
    ForeignKey("postcomments", ("postid",), "posts"),
    ForeignKey("votes", ("postid",), "posts"),
    ForeignKey("postlinks", ("postid",), "posts"),
    ForeignKey("postlinks", ("relatedpostid",), "posts"),
    ForeignKey("tags", ("wikipostid",), "posts"),
    ForeignKey("tags", ("excerptpostid",), "posts"),
)

FOREIGN_KEYS = USER_FOREIGN_KEYS + KEYS_TO_POSTS

# References to users or posts with no declared foreign key. Deletes don't cascade through them.
PARENT_POST_FOREIGN_KEY = ForeignKey("posts", ("parentid",), "posts")
ACCEPTED_ANSWER_FOREIGN_KEY = ForeignKey("posts", ("acceptedanswerid",), "posts")
HISTORY_FOREIGN_KEYS = (
    ForeignKey("posthistory", ("userid",), "users"),
    ForeignKey("posthistory", ("postid",), "posts"),
)
UNDECLARED_FOREIGN_KEYS = (
    PARENT_POST_FOREIGN_KEY,
    ACCEPTED_ANSWER_FOREIGN_KEY,
    ForeignKey("posts", ("lasteditoruserid",), "users"),
    *HISTORY_FOREIGN_KEYS,
)
