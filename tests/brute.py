"""Plain-Python statements of the matching and date rules, used as test oracles.

They scan one text at a time, character by character, and are meant to be
obviously right rather than fast.
"""

from __future__ import annotations

import datetime as dt
import re

import regex

ASCII_WORD = set("abcdefghijklmnopqrstuvwxyz0123456789_")


def is_ascii_word(ch: str) -> bool:
    return ch in ASCII_WORD


def match_keywords(text: str | None, canon: dict[str, str]) -> list[str] | None:
    """canon maps lower-cased term key to reported spelling."""
    if text is None:
        return None
    t = text.lower()
    keys = sorted(canon, key=len, reverse=True)
    out, i, n = [], 0, len(t)
    while i < n:
        if i == 0 or not is_ascii_word(t[i - 1]):
            hit = None
            for k in keys:
                e = i + len(k)
                if t.startswith(k, i) and (e == n or not is_ascii_word(t[e])):
                    hit = k
                    break
            if hit is not None:
                out.append(canon[hit])
                i = i + len(hit) + 1
                continue
        i += 1
    return out


_UWORD = regex.compile(r"[\p{L}\p{M}\p{Nd}\p{Pc}]")


def _uw(ch: str) -> bool:
    return bool(_UWORD.match(ch))


def match_case_sensitive(text: str | None, terms: list[str]) -> list[str] | None:
    if text is None:
        return None
    out, i, n = [], 0, len(text)

    def boundary(p: int) -> bool:
        a = p > 0 and _uw(text[p - 1])
        b = p < n and _uw(text[p])
        return a != b

    while i <= n:
        hit = None
        for term in terms:
            if term and text.startswith(term, i) and boundary(i) and boundary(i + len(term)):
                hit = term
                break
        if hit:
            out.append(hit)
            i += len(hit)
        else:
            i += 1
    return out


ASCII_SPACE = set(" \t\n\r\f\x0b")


def match_first(text: str | None, terms: list[str]) -> str | None:
    if text is None:
        return None
    t = text.lower()
    n = len(t)
    for i in range(n + 1):
        if i > 0 and t[i - 1] not in ASCII_SPACE:
            continue
        for term in terms:
            e = i + len(term)
            if t.startswith(term, i) and (e == n or t[e] in ASCII_SPACE):
                return term
    return ""


def parse_day(raw: str | None) -> dt.date | None:
    if raw is None:
        return None
    s = regex.sub(r"^\s+|\s+$", "", raw)
    pats = [
        (r"^(\d{4})-(\d{2})-(\d{2})$", (1, 2, 3)),
        (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$", (1, 2, 3)),
        (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", (3, 1, 2)),
        (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", (3, 1, 2)),
    ]
    for pat, (yi, mi, di) in pats:
        m = re.match(pat, s, flags=re.ASCII)
        if m:
            try:
                d = dt.date(int(m.group(yi)), int(m.group(mi)), int(m.group(di)))
                if m.lastindex == 6:
                    dt.time(int(m.group(4)), int(m.group(5)), int(m.group(6)))
                return d
            except ValueError:
                return None
    return None
