"""Independent consumers of one topic.

Each sink is its own streaming query with its own checkpoint, so each keeps
its own progress, and a failure in one stops only that one.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def fan_out(sinks: dict[str, Callable[[], object]]) -> dict[str, str]:
    """Run all sink jobs at the same time; return each one's outcome (``ok`` or the error text).

    A failing sink is reported and the others still run to completion.
    """
    def outcome(start: Callable[[], object]) -> str:
        try:
            start()
        except Exception as exc:
            return f"failed: {type(exc).__name__}: {exc}"
        return "ok"

    with ThreadPoolExecutor(max(1, len(sinks))) as pool:
        return dict(zip(sinks, pool.map(outcome, sinks.values())))
