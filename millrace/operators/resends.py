"""Group messages that are resends of the same event, even if its id, aliases or payload changed.

Two messages are linked if they share an event id or normalized content. The graph's nodes are those
ids and content hashes rather than the messages, so any number of duplicates produces a single edge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.fields import is_blank
from millrace.operators.graph import connected_components, relabel
from millrace.operators.skew import materialize_and_join
from millrace.operators.transform import normalize
from millrace.schemas import LOG_ORDER
from millrace.scratch import materialize
from millrace.settings import DEFAULT_RULES, EventRules

_CONTENT_COLUMNS = ("source", "event_type", "data", "source_timestamp")


def _with_nodes(messages: DataFrame, rules: EventRules) -> DataFrame:
    content = F.array(*_CONTENT_COLUMNS)
    return normalize(messages, rules).select(
        *LOG_ORDER,
        F.when(~is_blank(F.col("event_id")), F.concat(F.lit("id:"), "event_id")).alias(
            "id_node"
        ),
        F.when(~F.exists(content, is_blank), F.sha2(F.to_json(content), 256)).alias(
            "content_node"
        ),
    )


def _find_resend_components(message_nodes: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node whose connected component is labeled by another node.

    Content only connects nodes if it was sent under multiple ids, or both with and without an id. Such
    content is rare, and the iterative connected components step runs on that subset only.
    """
    anchors = (
        message_nodes.filter("content_node IS NOT NULL")
        .groupBy("content_node")
        .agg(
            F.min("id_node").alias("anchor"),
            F.expr(
                "min(id_node) <> max(id_node) OR count(id_node) < count(*) AS connects"
            ),
        )
        .filter("connects AND anchor IS NOT NULL")
        .drop("connects")
    )
    anchors = materialize(anchors, "anchors")
    edges = (
        message_nodes.select("content_node", "id_node")
        .dropna()
        .distinct()
        .join(anchors, "content_node")
    )
    id_components = connected_components(
        edges.select("id_node", "anchor").toDF("a", "b")
    )
    return materialize(
        id_components.union(relabel(anchors, "anchor", id_components)), "group-names"
    )


def group_resends(messages: DataFrame, rules: EventRules = DEFAULT_RULES) -> DataFrame:
    """Return the ``first_msg_id`` and ``group_size`` of each message's transitively linked resend group.

    Most groups are singletons, so only groups with multiple messages are materialized and joined back.
    """
    message_nodes = materialize(_with_nodes(messages, rules), "resends")
    node_key = F.coalesce(
        "id_node", "content_node", F.concat(F.lit("message:"), "msg_id")
    )
    members = relabel(
        message_nodes.select(*LOG_ORDER, node_key.alias("group")),
        "group",
        _find_resend_components(message_nodes),
    )
    groups = (
        members.groupBy("group")
        .agg(
            F.min(F.struct(*LOG_ORDER))["msg_id"].alias("first_msg_id"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return materialize_and_join(members, groups, ["group"], "msg_id").select(
        "msg_id",
        F.coalesce("first_msg_id", "msg_id").alias("first_msg_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
