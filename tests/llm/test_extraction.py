"""Tests for HTML text extraction. All pages are synthetic."""

import pytest
from tests.llm.corpora import generate_text
from tutorprep.llm.extraction import (
    extract_main_text,
    build_default_training_blocks,
    train_tree,
)
from tutorprep.llm.html_blocks import extract_text_blocks

ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
OTHER = generate_text(3, 25)
MENU_HTML = "<ul><li><a href=/>Home<li><a href=/b>About us</a></ul>"
BODY_HTML = f"<h1>A title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
EXPECTED_MAIN_TEXT = f"A title\n{ONE}\nShort.\n{TWO}"

LAYOUTS = [
    f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{BODY_HTML}</article>"
    f"<section id=comments><article><p>{OTHER}</article></section></main><footer>{OTHER}",
    f"<body class=has-sidebar><div class=topNav>{MENU_HTML}</div><div class=cookie-bar><p>{OTHER}</div>"
    f"<div class=post-body>{BODY_HTML}<div class=ad>{OTHER}</div></div><div class=sidebar><p>{OTHER}",
    f"<div>{MENU_HTML}</div><div>{BODY_HTML}</div><div><div><a href=/u>Kim</a><p>{OTHER}</div></div>"
    "<div>All rights reserved</div>",
    f"<table><tr><td>{MENU_HTML}<td>{BODY_HTML}<tr><td>All rights reserved</table>",
    f"<main><div>{MENU_HTML}</div><div>{BODY_HTML}</div><div><h3>More</h3><p>{OTHER}</div></main>",
    f"<div>{BODY_HTML}</div><div><article><h2>Next</h2><p>{OTHER}</article></div>",
    f"<div>{MENU_HTML}</div><div><h1>A title</h1></div><div>{ONE}<br> <br>Short.<br><br>{TWO}</div>",
    f"<form><nav>{MENU_HTML}</nav><div>{BODY_HTML}</div></form>",
    f"<article><header><h1>A title</h1></header><p><b>{ONE}<br><p>Short.<form><p>{OTHER}</form>"
    f"<p hidden>{OTHER}<p>{TWO}<script>a='</p><p>x'</script><!-- <p>y --></article>",
]


def test_decodes_entities_and_computes_block_features():
    html = '<p title="a>b"> x&amp;y&nbsp;&#x41;\n1 < 2<br>un<i>til</i><div><a href=/>go</a> on'
    (text, first_features), (_, second_features) = extract_text_blocks(html)
    assert text == "x&y A 1 < 2 until"
    assert first_features[:6] == (6, 0, 0, 0, 2, 0.5) and second_features[:6] == (
        2,
        0.5,
        6,
        0,
        0,
        0,
    )


def test_ignores_media_fallback_content():
    html = "<p>Watch <video>Your browser is too old.</video>this<canvas/> now.<audio>No.</p>End"
    assert [text for text, _ in extract_text_blocks(html)] == ["Watch this now.", "End"]
