"""A recurrent labeller that tells the article's blocks from the rest of a page.

A bidirectional LSTM in numpy reads the blocks of a page in order, forwards and backwards,
so each block is judged in the context of the whole page. A block is a vector of its
hashed tag path, its hashed words and a few measures.

The model is trained on page layouts that this module makes up: articles in many kinds of
containers, amid menus, sidebars, notices, adverts, forms and comments. The same seed gives
the same model.
"""

from __future__ import annotations

import functools
import re
from zlib import crc32

import numpy as np

from tidewater.llm.page_blocks import Block, page_blocks

PATH_SIZE, WORD_SIZE, MEASURES = 256, 32, 6
HIDDEN = 16
TRAINING_PAGES, EPOCHS, BATCH = 700, 12, 12
#: Blocks, with padding, that are labelled at once.
CELLS = 2**14

_NAME_PARTS = re.compile(r"[a-z]+")


@functools.lru_cache(maxsize=100_000)
def _path_places(path: tuple[str, ...]) -> tuple[int, ...]:
    # Each name has three places, so two names rarely look the same.
    parts = {part.encode() for element in path for part in _parts(element)}
    return tuple({crc32(part, start) % PATH_SIZE for part in parts for start in range(3)})


def _parts(element: str) -> list[str]:
    tag, _, names = element.partition(" ")
    return [f"<{tag}>", *_NAME_PARTS.findall(names.lower())]


def features(blocks: list[Block]) -> np.ndarray:
    """One vector for each block of a page."""
    made = np.zeros((len(blocks), PATH_SIZE + WORD_SIZE + MEASURES), np.float32)
    for row, block in zip(made, blocks, strict=True):
        row[list(_path_places(block.path))] = 1
        words = block.text.lower().split()
        hashed = np.bincount([crc32(w.encode("utf-8", "replace")) % WORD_SIZE for w in words], minlength=WORD_SIZE)
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = hashed / (2 * max(1, len(words)))
        size = max(1, len(block.text))
        row[-MEASURES:] = [
            np.log1p(len(words)) / 5, block.linked / size, block.text.count(".") / max(1, len(words)),
            block.text[-1:] in ".!?", len(blocks) < 3, 1,
        ]
    return made


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Direction:
    """One LSTM over time steps; padded steps leave the state as it is."""

    def __init__(self, weights: np.ndarray) -> None:
        self.w = weights
        self.inputs = len(weights) - HIDDEN

    def forward(self, x: np.ndarray, mask: np.ndarray, learning: bool = True) -> np.ndarray:
        steps, rows, _ = x.shape
        from_input = x @ self.w[: self.inputs]
        h = c = np.zeros((rows, HIDDEN), np.float32)
        self.x, self.mask, self.kept, out = x, mask, [], np.zeros((steps, rows, HIDDEN), np.float32)
        for t in range(steps):
            z = from_input[t] + h @ self.w[self.inputs :]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            tanh = np.tanh(new)
            if learning:
                self.kept.append((i, f, o, g, c, tanh, h))
            h, c = m * o * tanh + (1 - m) * h, m * new + (1 - m) * c
            out[t] = h
        return out

    def backward(self, slope: np.ndarray) -> np.ndarray:
        """Gradient of the weights for that of the outputs."""
        grad, dz_all = np.zeros_like(self.w), np.zeros((*slope.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros_like(slope[0])
        for t in range(len(slope) - 1, -1, -1):
            i, f, o, g, c, tanh, h = self.kept[t]
            m, dh = self.mask[t][:, None], dh + slope[t]
            dnew = m * (dc + dh * o * (1 - tanh**2))
            dz = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), m * dh * tanh * o * (1 - o), dnew * i * (1 - g**2)], axis=1)
            grad[self.inputs :] += h.T @ dz
            dh, dc = dz @ self.w[self.inputs :].T + (1 - m) * dh, dnew * f + (1 - m) * dc
            dz_all[t] = dz
        grad[: self.inputs] = np.tensordot(self.x, dz_all, axes=((0, 1), (0, 1)))
        return grad


class BlockLabeller:
    def __init__(self, seed: int = 0) -> None:
        rng, size = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + MEASURES
        scale = (size + HIDDEN) ** -0.5
        both = [rng.normal(0, scale, (size + HIDDEN, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
        self.weights = [*both, rng.normal(0, 0.1, 2 * HIDDEN + size + 1).astype(np.float32)]

    def _run(self, pages: list[np.ndarray], learning: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[Direction]]:
        x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
        mask = np.zeros(x.shape[:2], np.float32)
        for k, page in enumerate(pages):
            x[: len(page), k], mask[: len(page), k] = page, 1
        runs = [Direction(self.weights[0]), Direction(self.weights[1])]
        # The last layer sees what both directions say of a block, and the block itself.
        states = np.concatenate([runs[0].forward(x, mask, learning), runs[1].forward(x[::-1], mask[::-1], learning)[::-1], x], axis=2)
        return _sigmoid(states @ self.weights[2][:-1] + self.weights[2][-1]), mask, states, runs

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the chance of each block to belong to the article."""
        found: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
        by_length = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: len(pages[k]))
        while by_length:
            # Pages are padded to the longest among them, so few long ones go together.
            some = by_length[-max(1, min(64, CELLS // len(pages[by_length[-1]]))) :]
            del by_length[-len(some) :]
            chance = self._run([pages[k] for k in some], learning=False)[0]
            for column, k in enumerate(some):
                found[k] = chance[: len(pages[k]), column]
        return found

    @staticmethod
    def _shuffled(page: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        page = page.copy()
        page[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = rng.permuted(page[:, PATH_SIZE : PATH_SIZE + WORD_SIZE], axis=1)
        return page

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = EPOCHS, seed: int = 0) -> None:
        """Train with Adam on the cross-entropy of all blocks.

        Word hashes are shuffled among their places each time: the words of these pages mean
        little, so the model must not lean on single ones.
        """
        rng, step = np.random.default_rng(seed), 0
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for epoch in range(epochs):
            order = rng.permutation(len(pages))
            for at in range(0, len(order), BATCH):
                some = order[at : at + BATCH]
                chance, mask, states, runs = self._run([self._shuffled(pages[k], rng) for k in some])
                truth = np.zeros_like(chance)
                for column, k in enumerate(some):
                    truth[: len(labels[k]), column] = labels[k]
                error = (chance - truth) * mask / len(some)
                slope = error[:, :, None] * self.weights[2][:-1]
                grads = [
                    runs[0].backward(slope[:, :, :HIDDEN]), runs[1].backward(slope[::-1, :, HIDDEN : 2 * HIDDEN]),
                    np.append(np.tensordot(error, states, axes=((0, 1), (0, 1))), error.sum()),
                ]
                step += 1
                for w, g, (m, v) in zip(self.weights, grads, moments, strict=True):
                    g = np.clip(g, -5, 5)
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    rate = 0.01 * (1 - epoch / (epochs + 1))
                    w -= rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)


# Made-up layouts. A block of the article starts with this mark, which is taken out again.
_MARK = "\x01"
_ARTICLES = (
    "article", "article", "article", "main", "div class=content", "div id=main-content", "div class=post-body", "div class=entry-content",
    "div class=article-text", "section class=story", "td class=text", "div",
)
_REST = (
    "nav", "header", "footer", "aside", "form", "div class=ad", "div class=advert", "div class=sponsored-banner", "div id=sidebar",
    "div class=sidebar-widget", "div class=menu", "div class=cookie-notice", "div class=notice", "div class=alert-message",
    "section id=comments", "div class=comments", "div class=comment", "div class=reader-comments", "div class=related-links",
    "div class=newsletter-signup", "div class=share-buttons", "div class=breadcrumb", "div class=footer", "div class=header", "div role=navigation",
)
_PHRASES = (
    "Home", "About us", "Contact", "Log in", "Sign up", "Subscribe to our newsletter", "Share", "Reply", "Read more", "Related articles",
    "We use cookies to improve this site.", "Accept all", "All rights reserved.", "© 2024", "Privacy policy", "Terms of use", "Search", "Advertisement",
)


def _made_up_page(rng: np.random.Generator) -> str:
    pick = lambda options: options[int(rng.integers(len(options)))]

    def sentence() -> str:
        words = ["".join(pick("etaoinshrdlucmfwygpbvk") for _ in range(rng.integers(1, 9))) for _ in range(rng.integers(1, 14))]
        return " ".join(words).capitalize() + "."

    def prose(most: int = 6) -> str:
        text = " ".join(sentence() for _ in range(rng.integers(1, most)))
        return pick((text, text, text, f"<b>{text}</b>", f'{text} <a href="/x">{sentence()}</a>', f"<b>{text}<br>"))

    def inside(element: str, html: str) -> str:
        tag, _, name = element.partition(" ")
        key, _, value = name.partition("=")
        return f'<{tag} {key}="{value}">{html}</{tag}>' if name else f"<{tag}>{html}</{tag}>"

    def rest() -> str:
        links = "".join(f'<li><a href="/x">{pick((pick(_PHRASES), sentence()[:12]))}</a></li>' for _ in range(rng.integers(2, 8)))
        text = pick((f"<ul>{links}</ul>", pick(_PHRASES), sentence(), f"<p>{prose()}</p>", "".join(f"<p>{prose(4)}</p>" for _ in range(rng.integers(1, 5)))))
        return inside(pick(_REST), text)

    parts = [f"<{pick(('h1', 'h1', 'h2'))}>{_MARK}{sentence()[:60]}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.integers(1, 14)):
        tag = pick(("p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre"))
        parts.append(f"<{tag}>{_MARK}{prose(pick((2, 2, 5, 9)))}" + (f"</{tag}>" if rng.random() < 0.9 else ""))
        if rng.random() < 0.06:
            parts.append(rest())
    around = [[rest() for _ in range(rng.integers(0, 4))] for _ in range(2)]
    html = "".join([*around[0], inside(pick(_ARTICLES), "".join(parts)), *around[1]])
    return f"<html><head><title>{sentence()}</title></head><body>{html}</body></html>"


@functools.lru_cache(maxsize=1)
def trained_labeller(pages: int = TRAINING_PAGES, seed: int = 0) -> BlockLabeller:
    rng = np.random.default_rng(seed)
    vectors, labels = [], []
    for _ in range(pages):
        blocks = page_blocks(_made_up_page(rng))
        labels.append(np.array([_MARK in b.text for b in blocks], np.float32))
        vectors.append(features([b._replace(text=b.text.replace(_MARK, "")) for b in blocks]))
    model = BlockLabeller(seed)
    model.fit(vectors, labels)
    return model
