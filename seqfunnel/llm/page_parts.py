"""Splits the source of a web page into text blocks and the boxes around them."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import xxhash

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)""",
    re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
_SPACE = re.compile(r"[\x20\x09-\x0D]+")

# Elements whose content is never shown as text of the page.
HIDDEN = frozenset("script style title noscript template iframe svg math object textarea select".split())
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that end the text block before them.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre tr td th caption figcaption address summary br hr".split())
# Elements that group blocks and may be a site's template.
BOXES = frozenset("""html body div section article main nav aside header footer form fieldset dialog menu
    ul ol dl table tbody thead tfoot figure details""".split())
# A new one of these ends an open one of the same group.
ENDS = [frozenset(["li"]), frozenset(["dt", "dd"]), frozenset(["tr"]), frozenset(["td", "th"]), frozenset(["option"])]
# Words in the names of elements, classes, ids and roles that say a box isn't part of the article.
FURNITURE = frozenset("""nav aside footer form dialog menu ad ads advert adverts advertisement sponsored promo
    banner cookie cookies consent notice sidebar navbar navigation breadcrumb breadcrumbs comment comments
    respond share sharing social related newsletter subscribe popup modal widget contentinfo
    complementary""".split())
# The same outside of the article only, which may have a header of its own.
OUTER_FURNITURE = frozenset(["header", "masthead"])
# Words that only say that a box holds things: ``related-posts`` is furniture, ``related-work`` isn't.
HOLDERS = frozenset("""area articles bar block box button buttons container content form group inner item items
    left link links list main menu message outer panel posts right section site slot stories thread top unit
    wrap wrapper""".split())
# Of a page without a marked article, the smallest box with this share of its prose is the article.
PROSE_SHARE = 0.9


@dataclass
class Box:
    parent: int
    tag: str
    names: frozenset[str]
    furniture: bool
    prose: int = 0
    parts: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    key: int = 0


def says_furniture(name: str) -> bool:
    """Whether a whole name stands for furniture: ``comment-list`` does, while ``has-sidebar`` and
    ``content-with-comments`` only tell what else a box holds."""
    found = [x for x in re.split(r"[^a-z]+", name) if x]
    return not FURNITURE.isdisjoint(found) and all(x in FURNITURE or x in HOLDERS for x in found)


class Page:
    """The text blocks of a page in order, each with the box that it stands in."""

    def __init__(self, source: str):
        self.boxes = [Box(-1, "", frozenset(), False)]
        self.blocks: list[tuple[str, int]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._text: list[str] = []
        at, hidden = 0, ""
        for mark in _MARKUP.finditer(source):
            closing, tag, rest = mark.group(1), (mark.group(2) or "").lower(), mark.group(3) or ""
            if hidden:
                if closing and tag == hidden:
                    hidden, at = "", mark.end()
                continue
            self._text.append(source[at:mark.start()])
            at = mark.end()
            if tag in HIDDEN:
                hidden = "" if closing or rest.endswith("/") else tag
            elif tag in PROSE or tag in BOXES:
                self._end_block()
                if closing:
                    self._close(tag)
                elif tag not in VOID:
                    self._start(tag, rest)
        if not hidden:
            self._text.append(source[at:])
        self._end_block()
        self._name_boxes()

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", html.unescape("".join(self._text))).strip(" ")
        self._text.clear()
        if text:
            tag, box = self._open[-1]
            self.blocks.append((text, box))
            self.boxes[box].texts.append(text)
            if tag in PROSE:
                self.boxes[box].prose += len(text)

    def _start(self, tag: str, rest: str) -> None:
        top, box = self._open[-1]
        if top == "p" or any(tag in group and top in group for group in ENDS):
            self._open.pop()
            box = self._open[-1][1]
        if tag in BOXES:
            whole = {tag}.union(*(value.lower().strip("\"'").split() for _, value in _ATTRIBUTE.findall(rest)))
            names = frozenset(x for name in whole for x in re.split(r"[^a-z]+", name) if x)
            self.boxes.append(Box(box, tag, names, any(map(says_furniture, whole))))
            box = len(self.boxes) - 1
        else:
            self.boxes[box].parts.append(tag)
        self._open.append((tag, box))

    def _close(self, tag: str) -> None:
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                del self._open[i:]
                return
            if tag not in BOXES and self._open[i][0] in BOXES:
                return

    def _article(self) -> set[int]:
        """The boxes that hold the article: those marked as such, or the smallest with nearly all prose."""
        free = self._free_boxes()
        marked = {i for i in free if self.boxes[i].tag in ("article", "main") or "main" in self.boxes[i].names}
        self.marked = bool(marked)
        if marked:
            return marked
        prose = [b.prose if i in free else 0 for i, b in enumerate(self.boxes)]
        for i in range(len(prose) - 1, 0, -1):
            prose[self.boxes[i].parent] += prose[i]
        return {max(i for i, n in enumerate(prose) if n >= PROSE_SHARE * prose[0])} if prose[0] else {0}

    def _free_boxes(self) -> set[int]:
        """The boxes that neither are furniture nor stand in any. A form may hold the whole page."""
        free = {0}
        for i, box in enumerate(self.boxes[1:], 1):
            if box.parent in free and (not box.furniture or box.tag in ("html", "body", "form")):
                free.add(i)
        return free

    def around(self, box: int) -> list[int]:
        """The box and those around it, innermost first."""
        found = []
        while box >= 0:
            found.append(box)
            box = self.boxes[box].parent
        return found

    def _is_furniture(self, box: int) -> bool:
        if box in self.wrappers:
            return False
        if box in self.inside:
            return self.boxes[box].furniture
        return not self.boxes[box].names.isdisjoint(FURNITURE | OUTER_FURNITURE)

    def _name_boxes(self) -> None:
        """Hash each subtree: outside of the article its elements and class names, with repeats
        as one; inside its texts too, so that only repeated content counts. The same goes for
        paragraphs outside if no article is marked. Boxes around the article, and its own, get no key."""
        article = self._article()
        self.wrappers = {b for a in article for b in self.around(a)}
        self.inside = set(article)
        for i, box in enumerate(self.boxes):
            if box.parent in self.inside and not (box.tag == "header" and self.boxes[box.parent].tag in ("", "html", "body")):
                self.inside.add(i)
        shapes: list[list[str]] = [sorted(set(b.parts)) for b in self.boxes]
        for i in range(len(self.boxes) - 1, 0, -1):
            box = self.boxes[i]
            texts = "\n".join(box.texts) if i in self.inside or (not self.marked and "p" in box.parts) else ""
            shape = f"{box.tag}.{'.'.join(sorted(box.names))}({','.join(sorted(set(shapes[i])))}){texts}"
            shapes[box.parent].append(shape if len(shape) < 64 else str(xxhash.xxh3_64_intdigest(shape)))
            if i not in self.wrappers:
                box.key = xxhash.xxh3_64_intdigest(shape) - 2**63

    def parts(self) -> list[tuple[str, list[int]]]:
        """(text, keys of the boxes around it) of each block in order, without furniture. Names
        never take the whole article away: if all of it is in boxes named as furniture, it stays."""
        furniture = [any(map(self._is_furniture, self.around(box))) for _, box in self.blocks]
        own = [i for i, (_, box) in enumerate(self.blocks) if box in self.inside]
        if all(furniture[i] for i in own):
            for i in own:
                furniture[i] = False
        return [(text, [self.boxes[b].key for b in self.around(box) if self.boxes[b].key])
                for (text, box), gone in zip(self.blocks, furniture, strict=True) if not gone]

    def article_hash(self) -> int:
        """Tells articles apart by their texts."""
        return xxhash.xxh3_64_intdigest("\n".join(text for text, box in self.blocks if box in self.inside)) - 2**63
