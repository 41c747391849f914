"""DDL schemas for the event JSON and the input tables."""

COMMITS_TYPE = (
    "array<struct<sha: string, message: string, author: struct<name: string>>>"
)
HEADERS_TYPE = "array<struct<key: string, value: binary>>"

# The feed event fields that the jobs read. Additional fields are allowed and ignored.
EVENT_JSON_SCHEMA = f"""
    id string, type string, created_at string,
    actor struct<display_login: string>, repo struct<id: string, name: string>,
    payload struct<commits: {COMMITS_TYPE}, action: string, number: string>"""
# Fields in EVENT_JSON_SCHEMA that are objects or arrays.
EVENT_JSON_NESTED_FIELDS = ("actor", "repo", "payload", "commits", "author")
# Payload fields in the feed's documented schema.
PAYLOAD_FIELDS = ("ref", "commits")

EVENT_SCHEMA = f"""
    id string, type string, actor_login string, repo_name string, commits {COMMITS_TYPE},
    event_ts timestamp, ingest_ts timestamp"""
EVENT_COLUMNS = (
    "id",
    "type",
    "actor_login",
    "repo_name",
    "commits",
    "event_ts",
    "ingest_ts",
)

RECORD_SCHEMA = f"""
    topic string, partition_no int, msg_offset bigint, ingest_ts timestamp,
    msg_key binary, msg_value binary, headers {HEADERS_TYPE}"""
PARTITION_KEY = ("topic", "partition_no")
# Deduplication key: rows that match on these columns are repeated reads of the same broker record.
RECORD_KEY = (*PARTITION_KEY, "msg_offset")

POLL_SCHEMA = """
    poll_id bigint, poller_id bigint, polled_at timestamp, http_status int,
    rate_remaining string, rate_reset string, body string"""

TABLE_SCHEMAS = {
    "repo_events": EVENT_SCHEMA,
    "topic_records": RECORD_SCHEMA,
    "avro_records": RECORD_SCHEMA,
    "feed_polls": POLL_SCHEMA,
    "avro_schemas": "schema_id bigint, event_type string, schema_version int, schema_json string",
    "consumer_offsets": """
        consumer string, topic string, partition_no int, next_offset bigint,
        committed_at timestamp""",
    "sentiment_lexicon": "token string, valence double",
    "commit_labels": "label_id bigint, message string, sentiment string",
    "actor_profiles": "actor_id bigint, login string, timezone string, account_kind string",
    "repo_snapshots": """
        snapshot_id bigint, repo_name string, fetched_at timestamp, main_language string,
        fork_of string, depends_on array<string>""",
    "watchlists": "team_id bigint, repo_name string, added_at timestamp, removed_at timestamp",
}

# Event types referenced by the jobs.
PUSH = "PushEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"
PULL_REQUEST = "PullRequestEvent"
ISSUE = "IssuesEvent"
ISSUE_COMMENT = "IssueCommentEvent"
RELEASE = "ReleaseEvent"
REVIEW = "PullRequestReviewEvent"
CREATE = "CreateEvent"
DELETE = "DeleteEvent"
