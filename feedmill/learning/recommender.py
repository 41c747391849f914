"""Repository recommendations from developer-repository interactions.

The model is a mixture: a developer's next repository is either globally popular, or popular among
the repositories of an owner they have already interacted with.

    score = repository audience * (w / total audience + (1 - w) * affinity / owner's total audience)

The weight w is tuned by leave-one-out likelihood. Within an owner, scores follow popularity, so the
best unseen repositories are at the top of a few ranked lists. Taking just enough candidates from
each list gives the exact top k without scoring every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    desc,
    explode,
    expr,
    least,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from feedmill.functions.columns import or_zero, all_not_null
from feedmill.functions.times import utc_date
from feedmill.operators.dimensions import extract_repo_owner
from feedmill.operators.joins import lookup
from feedmill.operators.ordered import total, with_running_aggregates
from feedmill.operators.ranking import top_n_per_group
from feedmill.scratch import materialize, materialize_with_aggregate

CANDIDATE_WEIGHTS = tuple(step / 10 for step in range(1, 10))

# Key of the list of all repositories; cannot collide with an owner name, which never has a slash.
_GLOBAL_LIST_KEY = "/"
# Repositories with equal audience are hashed into this many buckets, so no single task sorts them all.
_TIE_BREAK_BUCKETS = 256


def split_by_time(
    events: DataFrame, held_out_days: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Split valid events into train and test sets, holding out the last `held_out_days` days."""
    valid_events = events.filter(all_not_null("actor_login", "repo_name", "event_ts"))
    age_days = date_diff(
        valid_events.agg(utc_date(F.max("event_ts"))).scalar(), utc_date("event_ts")
    )
    return valid_events.filter(age_days >= held_out_days), valid_events.filter(
        age_days < held_out_days
    )


def recommend(events: DataFrame, top_k: int = 10) -> DataFrame:
    """Return `actor_login, place, repo_name, score` for each developer's `top_k` unseen repositories."""
    interactions = events.select("actor_login", "repo_name").dropna().distinct()
    interactions, num_interactions = materialize_with_aggregate(
        interactions.withColumn("owner", extract_repo_owner("repo_name")), count("*")
    )

    list_interactions = interactions.withColumn(
        "list", explode(array("owner", lit(_GLOBAL_LIST_KEY)))
    )
    rankings = materialize(
        _rank_by_popularity(
            list_interactions.groupBy("list", "repo_name").agg(
                count("*").alias("audience")
            )
        )
    )
    interests = materialize(_build_user_interests(list_interactions, rankings))

    weight = _tune_popularity_weight(interests, num_interactions)
    affinity = when(
        col("list") != _GLOBAL_LIST_KEY, expr("known / breadth / list_audience")
    )
    rate = weight / max(num_interactions, 1) + (1 - weight) * or_zero(affinity)
    candidates = _explode_ranks(
        interests.withColumn("rate", rate), least(col("known") + top_k, "length")
    )

    scored = (
        lookup(
            candidates.select("actor_login", "list", "rank", "rate"),
            rankings,
            ["list", "rank"],
        )
        .groupBy("actor_login", "repo_name")
        .agg(F.max(col("rate") * col("audience")).alias("score"))
        .join(interactions, ["actor_login", "repo_name"], "left_anti")
    )
    ranked = top_n_per_group(
        scored, ["actor_login"], [desc("score"), "repo_name"], top_k
    )
    return ranked.select("actor_login", "place", "repo_name", "score")


def _build_user_interests(
    list_interactions: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Count each developer's repositories per list (`known`) and overall (`breadth`), and add list totals."""
    repo_counts = list_interactions.groupBy("actor_login", "list").agg(
        count("*").alias("known")
    )
    actor_totals = repo_counts.filter(col("list") == _GLOBAL_LIST_KEY).selectExpr(
        "actor_login", "known AS breadth"
    )
    list_totals = rankings.groupBy("list").agg(
        F.sum("audience").alias("list_audience"), count("*").alias("length")
    )
    return lookup(lookup(repo_counts, actor_totals, "actor_login"), list_totals, "list")


def _tune_popularity_weight(interests: DataFrame, num_interactions: int) -> float:
    """Return the candidate weight with the highest leave-one-out likelihood."""
    examples = interests.filter(
        (col("list") != _GLOBAL_LIST_KEY) & (col("breadth") > 1)
    )
    affinity = expr("(known - 1) / (breadth - 1) / list_audience")
    log_likelihoods = [
        F.sum(col("known") * log(w / max(num_interactions, 1) + (1 - w) * affinity))
        for w in CANDIDATE_WEIGHTS
    ]
    _, weight = max(
        zip(examples.agg(*map(or_zero, log_likelihoods)).first(), CANDIDATE_WEIGHTS)
    )
    return weight


def _rank_by_popularity(repos: DataFrame) -> DataFrame:
    """Add a 1-based `rank` within each list, ordered by descending audience."""
    bucket = -col("audience") * _TIE_BREAK_BUCKETS + pmod(
        xxhash64("repo_name"), lit(_TIE_BREAK_BUCKETS)
    )
    return with_running_aggregates(
        repos, ["list"], bucket, ["repo_name"], {"rank": total(lit(1))}
    )


def _explode_ranks(
    df: DataFrame, max_rank: Column, chunk_size: int = 4096
) -> DataFrame:
    """Generate one row per `rank` from 1 to `max_rank`, in chunks to spread long ranges across tasks."""
    chunks = df.withColumn("depth", max_rank)
    chunks = chunks.withColumn(
        "start", explode(expr(f"sequence(1L, depth, {chunk_size}L)"))
    )
    ranks = expr(f"sequence(start, least(start + {chunk_size - 1}, depth))")
    return chunks.repartition("actor_login", "list", "start").withColumn(
        "rank", explode(ranks)
    )
