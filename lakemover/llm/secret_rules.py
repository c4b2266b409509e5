"""Regex rules for detecting credentials in text."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """Detects leftmost, non-overlapping matches of `pattern` whose `group` meets length and entropy thresholds.

    Case folding and character classes are ASCII-only. `hint` is an RE2 pattern that must occur in every
    finding; it is a cheap prefilter for skipping texts. `min_entropy` is in bits per character.
    """

    kind: str
    pattern: str
    hint: str = ""
    group: int = 0
    min_length: int = 1
    min_entropy: float = 0.0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule's definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end of each full match as zero-based code point offsets."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            value = match[self.group] or ""
            if len(value) >= self.min_length and (
                not self.min_entropy or _entropy(value) >= self.min_entropy
            ):
                yield match.span()


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        hint=r"""(?i)(password|passwd|secret|token|key)["']? *[:=]""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", hint="AKIA", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}", hint=r"[0-9a-f]{24}"),
)

# The base rules plus the documented formats of common keys and tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        hint="PRIVATE KEY-----",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", hint=r"\.eyJ"
    ),
    SecretRule(
        "service_token",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)([\w-]{20,})",
        hint="gh[pousr]_|glpat-|xox[abprs]-|k_live_|AIza",
        group=1,
        min_entropy=3.0,
    ),
    SecretRule(
        "bearer",
        r"\bBearer ([\w+/.~-]{20,}=*)",
        hint="Bearer ",
        group=1,
        min_entropy=3.0,
    ),
    SecretRule(
        "url_login", r"(?<=://)[^\s:/@]+:[^\s/@]{3,}(?=@)", hint=r"://[^:/@ ]+:[^/@ ]+@"
    ),
)


def _entropy(value: str) -> float:
    return -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
