"""Layout points of page texts, and pages built to be slow. All pages are made up for the tests."""

import time

import pytest

from spendlens.llm.page_text import PageReader, page_text

PAGES = [
    ("<ol start=5><li>a<li value=9>b<li>c</ol>", "5. a\n9. b\n10. c"),
    ("<ol start=x><li value=''>a<li>b</ol>", "1. a\n2. b"),
    ("a<br><br>b<br>c<p>d<br></p>e", "a\n\nb\nc\n\nd\n\ne"),
    ("<details><summary>S</summary>text<p>more</details>x<details open><summary>T</summary>shown</details>", "S\nx\nT\nshown"),
    ("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b></div><dialog>d</dialog><dialog open>e</dialog>", "yes\ne"),
    ("<form>q<input type=submit value='Send it'><input type=text value=typed></form>", "q Send it"),
    ("<ul><li>a<br><br>b</ul>", "- a\n\n  b"),
    ("<table><tr><th colspan=2>Both<th>C<tr><td>a<td>b<td>c</table>", "Both  | C\na | b | c"),
    ("<table><tr><td colspan=2>a long heading<td>C<tr><td>a<td>b<td>c</table>", "a long heading | C\na | b          | c"),
    ("<table><tr><td rowspan=2>k<td>1<tr><td>2<tr><td>m<td>3</table>", "k | 1\n  | 2\nm | 3"),
    ("<table><tr><td>a<td rowspan=0>z<td>1<tr><td>b<td>2<tr><td>c<td>3</table>", "a | z | 1\nb |   | 2\nc |   | 3"),
    ("<table><tr><td colspan=x rowspan=-1>a<td colspan=99999999999>b<tr><td>c</table>", "a | b\nc"),
    ("<style>.ad, p#x { color: red; display : none }</style><p class='big ad'>no<p id=x>no<div id=x>yes</div>", "yes"),
    ("<style>b{visibility:hidden} .on{visibility:visible}</style>a <b>no <i class=on>yes</i></b>", "a yes"),
    ("<style>@media print{p{display:none}} @media screen{ i{display:none} } /* b{display:none} */</style><p>a<i>no</i> <b>b</b>", "a b"),
    ("<style>p{display:none!important} #a{display:block} u{display:none}</style><p id=a>no</p><u style='display:inline'>yes</u>", "yes"),
]


def test_layout(spark):
    frame = spark.createDataFrame([(i, html) for i, (html, _) in enumerate(PAGES)], "page_id int, html string")
    got = {row.page_id: row.text for row in frame.select("page_id", page_text("html").alias("text")).collect()}
    assert [got[i] for i in range(len(PAGES))] == [text for _, text in PAGES]
    assert frame.limit(0).select(page_text("html")).collect() == []


@pytest.mark.parametrize(
    "first, second, n",
    [
        ("<b>", "<li>x", 40_000),
        ("<div>x", "", 40_000),
        ("<table>", "<td>x", 40_000),
        ("<span>x", "<div>", 40_000),
        ("<table><tr>", "<td rowspan=0 colspan=9>x<tr>", 5_000),
        ("<style>@media all{/*", "</style>x", 40_000),
    ],
)
def test_time_grows_with_the_page_alone(first, second, n):
    reader = PageReader()
    start = time.process_time()
    reader.feed(first * n + second * n)
    assert "x" in reader.text() and time.process_time() - start < 60
