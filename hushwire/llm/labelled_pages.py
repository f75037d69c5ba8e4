"""Labelled page layouts that the content model is trained on.

The layouts are written for this purpose.  Each is an outline: indented lines
name an element and its classes; ``*`` marks the element that is the main
content, ``!`` an element within it that isn't, and text stands after ``|``.
``~`` is a linked text.
"""

from __future__ import annotations

import re

SHORT = "Quite so."
LINE = "A sentence of middling length that says one thing or another."
LONG = LINE + " " + "It goes on for some time, as paragraphs do, with detail after detail. " * 3

OUTLINES = """
head
  meta
body
  header.site-header
    div.logo | ~Home
    nav.main-menu
      ul
        li | ~News
        li | ~About us
        li | ~Contact
  div.cookie-notice | {LINE}
  main
    *article.post
      h1 | {LINE}
      p | {LONG}
      p | {SHORT}
      h2 | {SHORT}
      p | {LINE}
      blockquote
        p | {LINE}
      ul
        li | {SHORT}
        li | {LINE}
      p | {SHORT}
      !div.share-buttons | ~Share
    section.comments
      h3 | Comments
      div.comment
        p | {LONG}
      div.comment
        p | {LINE}
      form.reply
        p | {SHORT}
  aside.sidebar
    h3 | Related
    ul
      li | ~{LINE}
      li | ~{LINE}
    div.newsletter
      p | {LINE}
  footer
    p | {SHORT}
    p | {LINE}
---
body
  nav
    ul
      li | ~One
      li | ~Two
  div.ad | {LINE}
  *article
    h1 | {LINE}
    p | {LONG}
    p | {SHORT}
    p | {SHORT}
    p | {LINE}
    p | {LONG}
  div.advert | {LONG}
  footer | {LINE}
---
body
  div#top.header.banner
    div.menu
      p | ~Start
      p | ~Archive
    form.search | {SHORT}
  div#wrapper.container
    *div#content.entry.text.story.body
      h1.title | {LINE}
      div.byline | {SHORT}
      p | {LONG}
      p | {LINE}
      div
        p | {LONG}
        p | {SHORT}
      table
        tr
          td | {SHORT}
          td | {SHORT}
      pre | {LINE}
      !div.ads.promo.sponsored | {LINE}
      p | {SHORT}
      !aside.related
        p | ~{LINE}
      figure
        figcaption | {SHORT}
      p | {LONG}
      !section#comments.discussion.respond
        h2 | {SHORT}
        ol
          li.comment | {LONG}
          li.comment | {LINE}
    div#side.widget.right
      p | {LINE}
      p | ~{SHORT}
  div#bottom.footer.copyright.legal | {LINE}
---
body
  div.alert.notice.consent.banner
    p | {LONG}
  div.breadcrumb.navigation | ~{LINE}
  section.page.main
    *div.article.content.main
      header
        h1 | {LINE}
        p.lead.intro | {LINE}
      section
        h2 | {SHORT}
        p | {LONG}
        p | {LINE}
        ol
          li | {LINE}
          li | {SHORT}
      section
        h3 | {SHORT}
        p | {LONG}
        dl
          dt | {SHORT}
          dd | {LINE}
    div.popup.modal.subscribe.signup
      p | {LINE}
    form.login
      p | {SHORT}
      div | {LINE}
    div.reader.comments.replies
      p | {LINE}
      p | {LONG}
      p | {SHORT}
  div.social.share | ~{SHORT}
  footer.site-footer
    nav.links
      ul
        li | ~{SHORT}
        li | ~{SHORT}
    div | {SHORT}
---
body
  div.page
    *main.content.article
      h1 | {SHORT}
      | {LINE}
      p | {SHORT}
      h2 | {LINE}
      p | {LONG}
      p | {LONG}
      div | {LINE}
    aside
      p | {LONG}
      p | {SHORT}
    div.sponsor.advertisement
      p | {LINE}
    div.related.recommended
      h4 | {SHORT}
      p | ~{LINE}
  footer
    p | {LONG}
---
body
  header.top
    h2 | ~{SHORT}
  div.row
    *div.recipe.article.post
      h1 | {LINE}
      p | {SHORT}
      ol
        li | {LINE}
        li | {SHORT}
        li | {LINE}
      ul
        li | {SHORT}
        li | {SHORT}
      p | {LINE}
    div.comments.reader.list
      h3 | {SHORT}
      div.comment.reply
        p | {LINE}
        p | {SHORT}
      div.comment
        p | {LONG}
        p | {LINE}
      p | {SHORT}
    div.newsletter.form
      p | {LINE}
  footer.bottom
    p | {SHORT}
---
body
  *div
    | {LONG} {LONG} {LONG}
  footer | {SHORT}
---
body
  *article
    | {LONG} {LONG}
  footer
    p | {SHORT}
---
body
  *div
    h1 | {SHORT}
    | {LONG} {LONG}
    p | {LONG}
  footer | {LINE}
---
body
  div.menu | ~{SHORT}
  *div
    | {LONG} {LONG} {LONG} {LONG}
  footer | {SHORT}
---
body
  *div
    | {LONG} {LONG} {LONG}
"""


def _page(outline: str) -> str:
    """The outline as html, with the labels as attributes."""
    out, ends = [], []
    for line in filter(str.strip, outline.split("\n")):
        depth = (len(line) - len(line.lstrip())) // 2
        while len(ends) > depth:
            out.append(ends.pop())
        element, _, text = line.strip().partition("| ")
        text = text.format(SHORT=SHORT, LINE=LINE, LONG=LONG)
        text = f'<a href="#">{text[1:]}</a>' if text.startswith("~") else text
        if not element:
            out.append(text)
            continue
        mark, tag, names = re.match(r"([*!]?)(\w+)(\S*)", element).groups()
        label = {"*": " data-main", "!": " data-other"}.get(mark, "")
        classes = " ".join(re.findall(r"[\w-]+", names))
        out.append(f'<{tag} class="{classes}"{label}>{text}')
        ends.append(f"</{tag}>")
    return "".join(out + ends[::-1])


PAGES = [_page(outline) for outline in OUTLINES.split("---")]
