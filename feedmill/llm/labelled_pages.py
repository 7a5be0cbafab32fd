"""A small synthetic dataset of labelled pages in common layouts, for users without training data.

In a layout template, `[5-9]` expands to 5 to 9 words of main text, `(5-9)` to 5 to 9 words of
boilerplate, and `{name}` to a random choice from `_PARTS[name]`.
"""

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_LINK = "<a href=/>(1-3)</a>"
_PARTS = {
    "links": [f"<ul>{f'<li>{_LINK}' * 4}</ul>", f"<p>{_LINK} | {_LINK} | {_LINK}</p>"],
    "teasers": ["<h3>(1-3)</h3><ul>" + "<li><a href=/>(5-14)</a>" * 3 + "</ul>"],
    "passage": [
        *["<p>[25-140]</p>"] * 4,
        "<p>[1-20]</p>",
        "<p>[1-8]</p><p>[1-12]</p>",
        "<p>[10-40] <a href=/>[1-6]</a> [3-30]</p>",
        "<p>[2-8] <a href=/>[1-8]</a> [2-5]</p>",
        "<h2>[1-8]</h2><p>[15-90]</p>",
        "<ul><li>[1-15]<li>[1-15]<li>[1-15]</ul>",
        "<blockquote><p>[8-50]</p></blockquote>",
        "<pre>[2-30]</pre>",
    ],
    "aside": [
        "(1-10)",
        "(10-90)",
        "<p>(1-20)",
        "<p>(20-120)",
        "<h3>(1-4)</h3><p>(5-60)",
    ],
    "furniture": [
        "",
        "<div class=ad>{aside}</div>",
        "<aside>{aside}</aside>",
        "<form>{aside}<input></form>",
        "<div class=related>{teasers}</div>",
    ],
    "insert": [
        *["", "{furniture}"] * 3,
        "<div><a href=/>(3-15)</a></div>",
        "<p>(1-2) <a href=/>(8-12)</a></p>",
        "<table><tr><th>[1-2]<th>[1-2]<tr><td>[1-6]<td>[1-6]</table>",
    ],
    "text": [
        "<p>[30-120]</p>{insert}{passage}{insert}{passage}{passage}",
        "{insert}{passage}{insert}<p>[40-150]</p>{passage}{insert}",
        "{passage}<p>[30-120]</p>",
    ],
    "comment": [
        f"<div><p>{_LINK} (1-4)</p><p>(3-80)</p></div>",
        "<div><b>(1-3)</b>{aside}</div>",
        "<div><p>(10-80)</p></div>",
    ],
    "comments": [
        "<h3>(1-3)</h3>{comment}{comment}",
        "{comment}",
        "{comment}{comment}{comment}",
    ],
    "notice": [
        "",
        "<div class=cookie-notice>{aside}</div>",
        "<div>(6-30)</div>",
        "<div><p>(15-60)</p></div><div>(5-40)</div>",
    ],
    "small print": ["<div>(4-30)</div>", "<div><p>(4-30)</p>{links}</div>"],
    "box": [
        "<div><h3>(1-3)</h3><p>(8-50)</p></div>",
        "<div><p>(8-30)</p><p>(8-30)</p></div>",
        "<div>{teasers}</div>",
        "<div>" + "<a href=/>(4-10)</a><p>(8-30)</p>" * 2 + "</div>",
        "<div>{comments}</div>",
    ],
}
_LAYOUTS = (
    """{notice}<header><h1>(1-6)</h1><nav>{links}</nav></header><main><article><h1>[2-14]</h1>
    {text}</article><section id=comments>{comments}</section></main><footer>{aside}</footer>""",
    """<nav>{links}</nav>{furniture}<article><h1>[1-12]</h1>{passage}</article>
    <footer>{aside}</footer>""",
    """<div>{links}</div>{notice}<article><header><h1>[3-12]</h1><p>[5-25]</p></header>{furniture}
    <div>{text}</div><div>{passage}</div><footer>{aside}</footer></article><div>{comments}</div>
    {small print}""",
    """<div id=header>{links}<h1>(1-4)</h1></div><div id=content><h2>[3-12]</h2>{text}</div>
    <div id=sidebar>{aside}{teasers}</div><div id=footer>{aside}</div>""",
    """<div>{links}</div>{notice}<div><h1>[3-12]</h1>{text}</div><div>{comments}</div>
    <div>{teasers}</div>{small print}""",
    """<div>(1-5)</div><div>{links}</div>{notice}<div><h1>[3-12]</h1>{furniture}<div>{text}</div>
    <div>{comments}</div></div><div><h3>(1-3)</h3><p>(8-60)</p></div>{small print}""",
    """<table><tr><td>{links}<td><b>[3-10]</b><br><br>[30-120]<br><br>[5-60]<br><br>[20-90]
    <td>{teasers}<tr><td>(4-20)</table>""",
    """<div class=menu>{links}</div>{notice}<div class=post><div>[3-10]</div><div>[30-120]</div>
    {furniture}<div>[4-40]</div><div>[20-90]</div></div>{furniture}{small print}""",
    """<div>{links}</div><div><h1>[2-9]</h1><div class=part>[35-120]</div><div>(2-20)</div>
    <div class=part>{passage}</div><div class=part>[5-90]</div></div>{small print}""",
    """{links}{furniture}<h1>[2-10]</h1>{text}<hr>{links}<p>(4-25)</p>""",
    """<p>(1-4)</p>{links}<h1>[2-10]</h1>{text}{teasers}{teasers}<p>(4-20)</p>""",
    """<div>(1-4)</div><div>{links}</div><div>[35-120]</div><div>[20-100]</div><div>[3-25]</div>
    <div>[35-90]</div><div>[20-90]</div><div>{teasers}</div>{small print}""",
    """<div>{links}</div>{notice}<h1>[3-12]</h1><div><p>[30-120]<p>[20-90]</div><div>{links}</div>
    <div><p>[30-120]<p>[20-90]<p>[20-90]</div><div>{teasers}</div>{small print}""",
    """<div class=main>{links}<h1>[2-12]</h1><div>{text}</div><div>{teasers}</div>{links}</div>""",
    """<main><h1>[2-12]</h1>{text}<div class=share>{links}</div></main><div>{teasers}</div>
    {furniture}<div class=replies>{comments}</div>{notice}""",
    """<nav>{links}</nav><div><h1>[2-12]</h1><div class=content>{text}</div></div>{small print}""",
    """<div>{links}</div>{notice}<div><h1>[3-12]</h1>{text}{passage}</div>{box}{box}
    {small print}""",
    """<div>{links}</div>{box}<div><h2>[3-12]</h2>{text}{passage}</div>{box}{small print}""",
    """{notice}<article><h1>[3-12]</h1><div><div>{passage}</div></div><div><div>{text}</div></div>
    <div><div>{passage}</div></div></article>{box}{small print}""",
    """{passage}""",
    """<div>[1-60]</div>""",
    """<nav>{links}</nav><aside>{teasers}</aside><footer>(4-30)</footer>""",
)


def generate_labelled_pages(
    spark: SparkSession, per_layout: int = 40, seed: int = 0
) -> DataFrame:
    """Generate `(html, main_text)` rows, sampling text lengths and template parts for each page."""
    pages = list(generate_pages(per_layout, seed))
    return spark.createDataFrame(pa.table(list(zip(*pages)), ["html", "main_text"]))


def generate_pages(per_layout: int, seed: int) -> Iterator[tuple[str, str]]:
    rng = random.Random(seed)

    def generate_words(match: re.Match) -> str:
        word = "main" if match[1] == "[" else "other"
        return " ".join([word] * rng.randint(int(match[2]), int(match[3])))

    for template in _LAYOUTS * per_layout:
        while "{" in template:
            template = re.sub(
                r"\{(.*?)\}", lambda match: rng.choice(_PARTS[match[1]]), template
            )
        html = re.sub(r"([\[(])(\d+)-(\d+)[\])]", generate_words, template)
        yield html, "\n".join(
            re.findall(r"main(?: main)*", re.sub(r"</?a\b.*?>", "", html))
        )
