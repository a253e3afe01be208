"""Event processing rules, retry policy and job settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

DEFAULT_STREAM = "events"
DEFAULT_WORKER = "worker-1"
DEDUP_TTL_S = 86_400

# Non-retryable error class that workers log for invalid events.
INVALID_EVENT_ERROR = "TransformationError"

# Producer field names for each canonical column, in order of precedence.
FIELD_ALIASES = {
    "event_id": ("eventId", "event_id", "id"),
    "event_type": ("eventType", "event_type", "type"),
    "data": ("body", "data", "payload"),
    "source": ("origin", "source"),
    "source_timestamp": ("created_at", "timestamp", "ts"),
}

# Fields excluded from the content fingerprint because they change when an event is resent.
VOLATILE_FIELDS = ("retry_count", "timestamp")

# Event types that only signal producer liveness.
NOISE_TYPES = ("heartbeat", "ping", "health_check", "test_event")

# Event type prefixes that map to each category and priority.
CATEGORY_PREFIXES = {
    "user_activity": ("user",),
    "commerce": ("order", "payment"),
    "infrastructure": ("system",),
    "monitoring": ("alert", "error"),
    "observability": ("log",),
}
PRIORITY_PREFIXES = {
    "high": ("error", "alert", "payment_failed", "system_critical"),
    "low": ("log", "analytics", "user_pageview"),
}


@dataclass(frozen=True, eq=False)
class EventRules:
    """Rules for transforming raw fields into an event. The first label with a matching prefix takes precedence."""

    aliases: Mapping[str, tuple[str, ...]] = field(default_factory=FIELD_ALIASES.copy)
    noise_types: tuple[str, ...] = NOISE_TYPES
    categories: Mapping[str, tuple[str, ...]] = field(
        default_factory=CATEGORY_PREFIXES.copy
    )
    default_category: str = "general"
    priorities: Mapping[str, tuple[str, ...]] = field(
        default_factory=PRIORITY_PREFIXES.copy
    )
    default_priority: str = "normal"
    required: tuple[str, ...] = ("event_type",)

    def __post_init__(self) -> None:
        for name in ("event_type", "data", *self.required):
            if name not in self.aliases or set(self.aliases[name]) & set(
                VOLATILE_FIELDS
            ):
                raise ValueError(
                    f"{name} decides outcomes, so it needs aliases on which all copies agree"
                )


@dataclass(frozen=True)
class RetryPolicy:
    """Policy for retrying or dead-lettering failed messages.

    ``max_attempts`` includes the initial attempt. Error classes in ``permanent_errors`` are never
    retried; leave it empty to retry all failures.
    """

    max_attempts: int = 3
    backoff_base_s: int = 2
    max_backoff_s: int = 30
    permanent_errors: tuple[str, ...] = (INVALID_EVENT_ERROR,)

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError(
                f"max_attempts must be at least 1, not {self.max_attempts}"
            )


@dataclass(frozen=True)
class Settings:
    """Job configuration, excluding input and output locations.

    ``files_per_batch`` limits the micro-batch size and defaults to one file per core. A stream polls every
    ``poll_interval_s`` seconds; without an interval it stops once it has caught up. Late messages (ordered before
    one already processed) fail the stream unless ``accept_late`` is set, which treats them as arriving now.

    ``worker`` and ``stream`` identify the worker and its stream in the logs. With ``flat_output``, the worker also
    writes each accepted event as a flattened, string-valued message.
    """

    rules: EventRules = field(default_factory=EventRules)
    retry: RetryPolicy = field(default_factory=RetryPolicy)
    dedup_ttl_s: int = DEDUP_TTL_S
    files_per_batch: int | None = None
    poll_interval_s: int | None = None
    accept_late: bool = False
    worker: str = DEFAULT_WORKER
    stream: str = DEFAULT_STREAM
    flat_output: bool = False

    def __post_init__(self) -> None:
        for name in ("dedup_ttl_s", "files_per_batch", "poll_interval_s"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")


DEFAULT_RULES = EventRules()
DEFAULT_RETRY = RetryPolicy()
DEFAULT_SETTINGS = Settings()
