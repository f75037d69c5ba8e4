"""A sequential, single-machine model of moderation used as a test oracle.

It replays records one at a time in ``seq`` order with plain dictionaries
and masks text with a hand-written scanner (no regular expressions), so it
shares no code with the Spark jobs under test.  Only for small test tables.
"""

from __future__ import annotations

import unicodedata

_JAVA_SPACE_EXTRA = {"\t", "\n", "\u000b", "\f", "\r", "\u001c", "\u001d", "\u001e", "\u001f"}
_NO_BREAK = {"\u00a0", "\u2007", "\u202f"}


def java_whitespace(ch: str) -> bool:
    if ch in _JAVA_SPACE_EXTRA:
        return True
    return unicodedata.category(ch) in ("Zs", "Zl", "Zp") and ch not in _NO_BREAK


def is_blank(v: str | None) -> bool:
    return v is None or all(java_whitespace(c) for c in v)


def fields(v: str, n: int) -> list[str] | None:
    if v.count("|") < n - 1:
        return None
    return v.split("|", n - 1)


def is_word_char(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd" or ch == "_"


def ascii_fold(s: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def utf16_len(s: str) -> int:
    return sum(2 if ord(c) > 0xFFFF else 1 for c in s)


def _boundary(text: str, i: int) -> bool:
    left = i > 0 and is_word_char(text[i - 1])
    right = i < len(text) and is_word_char(text[i])
    return left != right


def mask_step(text: str, word: str) -> str:
    n = len(word)
    fw = ascii_fold(word)
    ft = ascii_fold(text)
    out: list[str] = []
    i = 0
    while i <= len(text) - n:
        if ft[i : i + n] == fw and _boundary(text, i) and _boundary(text, i + n):
            out.append("*" * utf16_len(word))
            i += n
        else:
            out.append(text[i])
            i += 1
    out.append(text[i:])
    return "".join(out)


def utf8_key(s: str) -> bytes:
    return s.encode("utf-8", "surrogatepass")


def mask(text: str, words) -> tuple[str, list[str]]:
    changed = []
    for w in sorted((w for w in words if not is_blank(w)), key=utf8_key):
        new = mask_step(text, w)
        if new != text:
            changed.append(w)
        text = new
    return text, changed


def replay(chat, blocks, words):
    """Rows are (seq, key, value) tuples.  Returns verdict dicts in seq order."""
    events = []
    for seq, key, value in blocks:
        if is_blank(value):
            continue
        f = fields(value, 3)
        if f is not None:
            events.append((seq, 0, "b", key, f))
    for seq, key, value in words:
        if is_blank(value):
            continue
        f = fields(value, 2)
        if f is not None:
            events.append((seq, 0, "w", key, f))
    for seq, key, value in chat:
        if is_blank(value):
            continue
        f = fields(value, 4)
        if f is not None:
            events.append((seq, 1, "m", key, f))
    events.sort(key=lambda e: (e[0], e[1]))
    blocked: set[tuple[str, str]] = set()
    active: set[str] = set()
    out = []
    for seq, _, kind, key, f in events:
        if kind == "b":
            pair = (f[0], f[1])
            if f[2].lower() == "block":
                blocked.add(pair)
            else:
                blocked.discard(pair)
        elif kind == "w":
            w = f[0].lower()
            if f[1].lower() == "add":
                active.add(w)
            else:
                active.discard(w)
        else:
            mid, sender, receiver, text = f
            if (receiver, sender) in blocked:
                out.append(dict(seq=seq, key=key, message_id=mid, sender=sender, receiver=receiver,
                                text=text, delivered_text=None, verdict="blocked", words=None))
                continue
            masked, changed = mask(text, active)
            out.append(dict(seq=seq, key=key, message_id=mid, sender=sender, receiver=receiver,
                            text=text, delivered_text=masked,
                            verdict="censored" if masked != text else "clean", words=changed))
    return out


def final_rules(blocks, words):
    """Final active blocks {pair: last_seq} and words {word: last_seq}."""
    bl: dict = {}
    for seq, key, value in sorted(blocks, key=lambda r: r[0]):
        if is_blank(value):
            continue
        f = fields(value, 3)
        if f is None:
            continue
        bl[(f[0], f[1])] = (f[2].lower() == "block", seq)
    wl: dict = {}
    for seq, key, value in sorted(words, key=lambda r: r[0]):
        if is_blank(value):
            continue
        f = fields(value, 2)
        if f is None:
            continue
        wl[f[0].lower()] = (f[1].lower() == "add", seq)
    return ({k: s for k, (on, s) in bl.items() if on}, {k: s for k, (on, s) in wl.items() if on})


def snapshot(chat, blocks, words):
    bl, wl = final_rules(blocks, words)
    out = []
    for seq, key, value in chat:
        if is_blank(value):
            continue
        f = fields(value, 4)
        if f is None:
            continue
        mid, sender, receiver, text = f
        if (receiver, sender) in bl:
            out.append(dict(seq=seq, key=key, value=None, verdict="blocked"))
            continue
        masked, _ = mask(text, wl)
        out.append(dict(seq=seq, key=key, value=f"{mid}|{sender}|{receiver}|{masked}",
                        verdict="censored" if masked != text else "clean"))
    return out
