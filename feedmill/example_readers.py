"""Example custom reader, referenced by `example_settings/parsers/review.json`."""

import sys
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark import cloudpickle

from feedmill.functions.cells import WHITESPACE

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_reviews(payload: bytes, sheet_no: int) -> Iterator[list[str]]:
    """Yield a header, then one row per review in a catalogue, with the book's ID and title."""
    catalog = ElementTree.fromstring(payload)
    yield ["book_id", "title", "stars"]
    for book in catalog.iterfind("book") if catalog.tag == "catalog" else ():
        book_fields = [
            book.get("id", "").strip(WHITESPACE),
            _join_child_texts(book, "title"),
        ]
        for review in book.iterfind("reviews/review"):
            yield [*book_fields, _join_child_texts(review, "stars")]


def _join_child_texts(parent: Element, tag: str) -> str:
    texts = (
        "".join(child.itertext()).strip(WHITESPACE) for child in parent.iterfind(tag)
    )
    return ", ".join(filter(None, texts))
