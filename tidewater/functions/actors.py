"""Classifying actor logins as automation or people."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Label values of ``actor_type``.
BOTS = "Automation & Bots"
HUMANS = "Human Developers"

#: A login containing this literal text (case-sensitive) is an automation account.
BOT_MARKER = "[bot]"

#: Logins that are automation accounts although they lack the marker (exact match).
BOT_LOGINS = ("Copilot", "web-flow", "github-actions")


def is_bot(login: Column) -> Column:
    """True for automation logins; null logins are not bots (the result is never null)."""
    return F.coalesce(login.contains(BOT_MARKER) | login.isin(*BOT_LOGINS), F.lit(False))


def actor_type(login: Column) -> Column:
    """``Automation & Bots`` or ``Human Developers``; a null login counts as human."""
    return F.when(is_bot(login), F.lit(BOTS)).otherwise(F.lit(HUMANS))
