"""A linear-chain conditional random field that marks secrets in token sequences.

Every token is tagged as outside, as a secret's beginning or as its inside.  Scores add up from the token's own
shape, the tokens around it and the kind of file it stands in; the best tags of a whole text are
found by Viterbi decoding.  Training plants made-up secrets and look-alikes in windows of real text.
"""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from operator import ne

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
TOKEN = re.compile(r"\s?(?:[^\W_]+|[^\w\s]|_)")  # with the white space before it
SPACE = re.compile(r"\s")
PLACES = (0, -3, -2, -1, 1)  # the token itself and its neighbours, by distance
PAD = 3  # empty tokens around texts, so that no neighbour is from another text
REMEMBERED = 300_000
PIECE = 1_000_000  # characters tokenised at once
BLOCK = 256

_SHAPE = str.maketrans(string.ascii_uppercase + string.digits, "A" * 26 + "0" * 10)
_SHAPE |= dict.fromkeys(map(ord, string.ascii_lowercase), "a")
_CODE_SYMBOLS = set("=:{}[]();<>_/\\\"'")


def _level(part: int, whole: int) -> int:
    """0 for none and 5 for all, with four steps between."""
    return 0 if not part else 5 if part == whole else 1 + 4 * part // whole


def described(token: str, words: frozenset[str]) -> str:
    """Names of a token's features: its shape, whether white space is before it, and the token itself if it is one of ``words``."""
    bare = token.lstrip()
    n, joined = len(bare), "joined" if bare == token else "apart"
    size = n if n < 8 else 8 + n // 4 if n < 40 else 18
    if bare.isalpha() and (n == 1 or bare[1:].islower() or bare.isupper()):
        names = f"{joined}\tword {bare.isupper()} {size}"
    else:
        shape = bare.translate(_SHAPE)
        changes = sum(map(ne, shape, shape[1:]))
        digits = shape.count("0")
        names = (f"{joined}\tsize {size}\tdigits {_level(digits, n)}\tcapitals {_level(shape.count('A'), n)}\tchanges {min(changes, 9)}"
                 f"\tsize {size} with digits {digits > 0}\tsize {size} with changes {_level(changes, n)}")
    low = bare.lower()
    return f"{names}\tis {low}" if low in words else names


def _tokens(text: str, start: int, end: int) -> list[str]:
    """Tokens of a part of a text; a text's first one counts as having white space before it."""
    tokens = TOKEN.findall(text, start, end)
    if tokens and not start:
        tokens[0] = " " + tokens[0].lstrip()
    return tokens


class Features:
    """Numbers of the features known from training; others count as the last number, which weighs nothing."""

    def __init__(self, tokens: list[str], often: int = 8):
        counts = Counter(t.strip().lower() for t in tokens)
        self.words = frozenset(w for w, c in counts.items() if c >= often and len(w) <= 12)
        names = sorted({name for t in set(tokens) for name in described(t, self.words).split("\t")})
        self.number = {name: k for k, name in enumerate(names)}

    def rows(self, descriptions: list[str]) -> np.ndarray:
        """Features of described tokens, as rows of equal length."""
        rows = np.full((len(descriptions), 8), len(self.number), np.int64)
        for row, names in zip(rows, descriptions):
            found = [self.number.get(name, len(self.number)) for name in names.split("\t") if names]
            row[:len(found)] = found
        return rows


def _file_levels(flags: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Levels 0 to 7 of the shares of code symbols, and 8 to 15 of tokens with digits, in each text."""
    sums = np.add.reduceat(flags, begins, axis=0) if len(begins) else np.zeros((0, 2))
    return np.minimum(7, 16 * sums // np.maximum(1, sizes[:, None])).astype(np.int64) + [0, 8]


def _around(ids: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Scores of each token from its own and its neighbours' rows of ``table`` (tokens x places x tags)."""
    return sum(np.roll(table[ids, k], -place, axis=0) for k, place in enumerate(PLACES))


def best_tags(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Tags of the best path through a chain, for scores by tag and by step from tag to tag.

    A chain begins after an outside token and ends in one.  It is cut into blocks, whose best ways from tag to tag are found side by side; then the blocks are joined.
    """
    n, tags = scores.shape
    blocks = -(-n // BLOCK)
    inside = np.zeros((blocks * BLOCK, tags), np.float32)
    inside[:n] = scores
    inside[n:, 1:] = -1e6
    inside = inside.reshape(blocks, BLOCK, tags)
    way = np.where(np.eye(tags, dtype=bool), 0, -np.inf).astype(np.float32)[None].repeat(blocks, 0)  # from the tag before the block
    back = np.zeros((BLOCK, blocks, tags, tags), np.int8)
    for t in range(BLOCK):
        reach = way[:, :, :, None] + steps
        back[t] = reach.argmax(axis=2)
        way = reach.max(axis=2) + inside[:, t, None, :]
    first, entry = np.array([0.0] + [-1e6] * (tags - 1)), []
    for block in way.astype(np.float64):
        total = first[:, None] + block
        entry.append(total.argmax(axis=0))
        first = total.max(axis=0)
        first -= first.max()
    last = np.zeros(blocks, np.int64)
    start = last.copy()
    tag = int(first.argmax())
    for b in range(blocks - 1, -1, -1):
        last[b], tag = tag, entry[b][tag]
        start[b] = tag
    out = np.zeros((blocks, BLOCK), np.int8)
    every = np.arange(blocks)
    for t in range(BLOCK - 1, -1, -1):
        out[:, t] = last
        last = back[t, every, start, last]
    return out.reshape(-1)[:n]


class SecretTagger:
    """Weights of the field, and the tokens seen so far with the rows of their scores."""

    def __init__(self, features: Features, weights: np.ndarray, files: np.ndarray, steps: np.ndarray):
        self.features, self.weights, self.files, self.steps = features, weights, files, steps
        self.known: dict[str, int] = {}
        self.rows = {"": 0}  # by description; few, as most words share theirs
        self.table = np.zeros((1, len(PLACES), 3), np.float32)
        self.flags = np.zeros((1, 2), np.float32)

    def _learn(self, tokens: set[str]) -> None:
        """Give new tokens the row of their description."""
        new = {t: described(t, self.features.words) for t in tokens}
        rows = sorted(set(new.values()).difference(self.rows))
        if rows:
            self.rows.update(zip(rows, range(len(self.rows), len(self.rows) + len(rows))))
            self.table = np.concatenate([self.table, self.weights[:, self.features.rows(rows)].sum(axis=2).transpose(1, 0, 2)])
            self.flags = np.concatenate([self.flags, _file_flags(rows)])
        self.known.update((t, self.rows[names]) for t, names in new.items())

    def _ids(self, text: str) -> np.ndarray:
        at, parts = 0, [np.zeros(PAD, np.int64)]
        while at < len(text):
            space = SPACE.search(text, at + PIECE)
            end = space.start() if space else len(text)
            tokens = _tokens(text, at, end)
            if len(self.known) > REMEMBERED:
                self.known = {}
            self._learn(set(tokens).difference(self.known))
            parts.append(np.fromiter(map(self.known.__getitem__, tokens), np.int64, len(tokens)))
            at = end
        return np.concatenate(parts)

    def spans(self, texts: list[str]) -> list[list[tuple[int, int]]]:
        """Begin and end of every tagged secret in each text."""
        ids = [self._ids(t) for t in texts]
        sizes = np.array([len(i) for i in ids], np.int64)
        begins, flat = np.cumsum(sizes) - sizes, np.concatenate([*ids, np.zeros(PAD, np.int64)])
        scores = _around(flat, self.table)
        files = self.files[_file_levels(self.flags[flat], begins, sizes - PAD)].sum(axis=1)
        scores[:len(flat) - PAD] += np.repeat(files, sizes, axis=0)
        scores[flat == 0] = [0, -1e6, -1e6]
        tags = best_tags(scores, self.steps)
        found: list[list[tuple[int, int]]] = [[] for _ in texts]
        marked = np.flatnonzero(tags)
        for i in np.unique(np.searchsorted(begins, marked, "right") - 1):
            mine, previous = tags[begins[i] + PAD:begins[i] + sizes[i]], OUTSIDE
            for tag, token in zip(mine[:np.flatnonzero(mine)[-1] + 1].tolist(), TOKEN.finditer(texts[i])):
                if tag == INSIDE and previous:
                    found[i][-1] = (found[i][-1][0], token.end())
                elif tag:
                    found[i].append((token.end() - len(token[0].lstrip()), token.end()))
                previous = tag
        return found


def _file_flags(descriptions: list[str]) -> np.ndarray:
    """Whether each token is a symbol that is common in code, and whether it has a digit."""
    return np.array([(any(d.endswith(f"\tis {c}") for c in _CODE_SYMBOLS), "with digits True" in d) for d in descriptions], np.float32).reshape(-1, 2)


# Made-up secrets in the forms of common keys and passwords.  {x20} stands for 20 random characters of kind x.
SECRETS = ["ghp_{x36}", "glpat-{x20}", "sk-{x48}", "pk_live_{x24}", "xoxb-{d12}-{d12}-{x24}", "AIza{x35}", "SG.{x22}.{x43}", "eyJ{x17}.eyJ{x40}.{x43}",
           "{b40}", "{b43}=", "{H32}", "{H40}", "{h64}", "{x20}", "{x24}", "{x32}", "{x64}"]
PASSWORDS = ["{a6}{d3}{s1}", "{x12}", "{x10}{s1}", "{a5}{s1}{a4}{d2}", "{x8}{s1}{x4}", "{H4}{a5}{d3}", "{x16}", *SECRETS]
AROUND_PASSWORDS = ["password = \"?\"", "passwd: ?", "DB_PASSWORD=?", "pwd=?;", "https://admin:?@db.example.com/main", "login root with password ? now",
                    "secret: '?'", "<password>?</password>", "client_secret=?&", "\"pass\": \"?\","]
AROUND_SECRETS = ["Authorization: Bearer ?", "api key ?", "export API_TOKEN=?", "key = '?'", "private_key: ?", "credentials ?", "?", "\"?\"", "(?)"]
# Text that looks like secrets or their surroundings and is harmless.
HARMLESS = ["the password field is empty", "token count = {d4}", "the secret of {a5} {a7}", "see commit {h7}", "version {d1}.{d2}.{d1}", "ISBN {d3}-{d1}-{d2}-{d6}-{d1}",
            "id {h8}-{h4}-{h4}-{h4}-{h12}", "call +{d2} ({d3}) {d3}-{d4}", "on {d4}-{d2}-{d2}T{d2}:{d2}:{d2}Z", "{a6}_{a5}_{d4}.txt", "#{h6}", "order {d16}",
            "https://www.example.com/{a7}/{a5}-{a6}-{a4}-{d5}.html", "{a6}.{a5}@{a7}.example.com", "card {d4} {d4} {d4} {d4}", "HTTP/1.1 200 OK", "password = None",
            "token = get_token({a5})", "secret = os.environ['NAME']", "api_key: str", "{a5}[{d2}] = {a4}({d3})", "model {a2}-{d4}x", "change your password: click",
            "iPhone {d2} Pro and GPT {d1}", "if ({a4} == {d3}) return {a6};", "key {a5} and token {a6}", "{d3}.{d3}.{d1}.{d2}", "{a22}", "{a9}{d2}"]
_CHARACTERS = {"x": string.ascii_letters + string.digits, "d": string.digits, "h": "0123456789abcdef", "H": "0123456789ABCDEF",
               "b": string.ascii_letters + string.digits + "+/", "a": string.ascii_lowercase, "s": "!$%*?#&"}


def _filled(form: str, draw: random.Random) -> str:
    return re.sub(r"\{([xdhHbas])(\d+)\}", lambda m: "".join(draw.choices(_CHARACTERS[m[1]], k=int(m[2]))), form)


def planted(texts: list[str], seed: int = 0) -> list[tuple[str, list[tuple[int, int]]]]:
    """Texts with made-up secrets and harmless look-alikes put between their words, and where the secrets are."""
    draw, out = random.Random(seed), []
    for text in texts:
        words, new, spans = text.split(" "), "", []
        places = sorted(draw.choices(range(len(words) + 1), k=draw.randint(1, 4)))
        for i in range(len(words) + 1):
            for _ in range(places.count(i)):
                if draw.random() < 0.5:
                    new += _filled(draw.choice(HARMLESS), draw) + draw.choice(" \n")
                    continue
                forms, around = draw.choice([(PASSWORDS, AROUND_PASSWORDS), (SECRETS, AROUND_SECRETS)])
                before, after = draw.choice(around).split("?")
                new += before
                secret = _filled(draw.choice(forms), draw)
                spans.append((len(new), len(new) + len(secret)))
                new += secret + after + draw.choice(" \n")
            if i < len(words):
                new += words[i] + " "
        out.append((new, spans))
    return out


def train(examples: list[tuple[str, list[tuple[int, int]]]], rounds: int = 120, penalty: float = 2e-5) -> SecretTagger:
    """Fit the field to texts with known secrets, by gradient steps on the likelihood of their tags."""
    features = Features([t for text, _ in examples for t in _tokens(text, 0, len(text))])
    known, ids, tags = {"": 0}, [], []
    for text, spans in examples:
        mine, marks = [], []
        for token, m in zip(_tokens(text, 0, len(text)), TOKEN.finditer(text)):
            mine.append(known.setdefault(described(token, features.words), len(known)))
            start = m.end() - len(m[0].lstrip())
            inside = next((s for s in spans if s[0] <= start < s[1]), None)
            marks.append(OUTSIDE if not inside else BEGIN if start == inside[0] else INSIDE)
        ids.append(mine)
        tags.append(marks)
    sizes = np.array([len(i) for i in ids])
    long = max(sizes, default=0) + PAD
    grid, gold = np.zeros((len(ids), long), np.int64), np.zeros((len(ids), long), np.int64)
    for row, marks, mine, found in zip(grid, gold, ids, tags):
        row[:len(mine)], marks[:len(mine)] = mine, found
    rows, flat, empty, nothing = features.rows(list(known)), grid.reshape(-1), grid == 0, len(features.number)
    begins = np.arange(len(ids)) * long
    levels = _file_levels(_file_flags(list(known))[flat], begins, sizes)
    counts = np.zeros((long, len(ids), 3), np.float32)
    np.put_along_axis(counts, gold.T[:, :, None], 1, axis=2)
    gold_steps = np.zeros((3, 3))
    np.add.at(gold_steps, (gold[:, :-1].reshape(-1), gold[:, 1:].reshape(-1)), 1)
    weights = [np.zeros((len(PLACES), nothing + 1, 3), np.float32), np.zeros((16, 3), np.float32), np.zeros((3, 3), np.float32)]
    speed, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for k in range(1, rounds + 1):
        own, files, steps = weights
        scores = _around(flat, own[:, rows].sum(axis=2).transpose(1, 0, 2)).reshape(len(ids), long, 3) + files[levels].sum(axis=1)[:, None]
        scores[empty] = [0, -50, -50]
        chance, moves = _marginals(np.ascontiguousarray(scores.transpose(1, 0, 2)), steps)
        gap = (chance - counts).transpose(1, 0, 2)
        gap[empty] = 0
        by_text, gap = gap.sum(axis=1), gap.reshape(-1, 3)
        slopes = [np.zeros_like(w) for w in weights]
        for p, place in enumerate(PLACES):
            shifted = np.roll(gap, place, axis=0)
            for tag in range(3):
                by_token = np.bincount(flat, shifted[:, tag], len(known))
                slopes[0][p, :, tag] = np.bincount(rows.reshape(-1), np.repeat(by_token, rows.shape[1]), nothing + 1)
        np.add.at(slopes[1], levels, by_text[:, None])
        slopes[2] += moves - gold_steps
        for w, slope, v, s in zip(weights, slopes, speed, spread):  # Adam
            slope = slope / max(1, sizes.sum()) + penalty * w
            v += 0.1 * (slope - v)
            s += 0.01 * (slope ** 2 - s)
            w -= 0.2 * (1 - 0.9 * k / rounds) * (v / (1 - 0.9 ** k)) / (np.sqrt(s / (1 - 0.99 ** k)) + 1e-8)
        weights[0][:, nothing] = 0
        weights[0][0, features.number.get("apart", nothing), INSIDE] = -30  # secrets hold no white space
    return SecretTagger(features, *weights)


def _marginals(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of every tag (places x texts x tags), and expected numbers of steps from tag to tag."""
    power, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(steps)
    forward, backward = power.copy(), np.ones_like(power)
    for t in range(1, len(power)):  # rescaled at every place, which cancels out below
        forward[t] *= forward[t - 1] @ move
        forward[t] /= forward[t].sum(axis=1, keepdims=True)
    for t in range(len(power) - 2, -1, -1):
        backward[t] = (backward[t + 1] * power[t + 1]) @ move.T
        backward[t] /= backward[t].sum(axis=1, keepdims=True)
    chance = forward * backward
    chance /= chance.sum(axis=2, keepdims=True)
    both = forward[:-1, :, :, None] * move * (backward * power)[1:, :, None]
    return chance, (both / both.sum(axis=(2, 3), keepdims=True)).sum(axis=(0, 1))
