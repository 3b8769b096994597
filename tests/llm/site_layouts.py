"""Hand-written synthetic HTML pages that mimic common CMS and web framework layouts."""

from tests.llm.support import random_sentence

TITLE = "A long day"
ONE = random_sentence(50, 11)
TWO = random_sentence(35, 12)
THREE = random_sentence(65, 13)
MAIN_TEXT = "\n".join([TITLE, ONE, TWO, THREE])

H1 = f"<h1>{TITLE}</h1>"
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINK_LIST = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_sentence(2, n)}</a></li>' for n in range(5))
    + "</ul>"
)
INLINE_LINKS = " · ".join(
    f'<a href="/{n}">{random_sentence(1, n)}</a>' for n in range(6)
)
BLURB = f"<p>{random_sentence(18, 21)}</p>"
REMARK = f"<p>{random_sentence(40, 22)}</p>"

SITE_LAYOUTS = {
    "blog theme": f"""<div id="page"><header id="masthead">{LINK_LIST}</header><div id="primary"><main>
        <article class="hentry type-post"><header class="entry-header">{H1}</header>
        <div class="entry-content">{BODY}</div><footer class="entry-meta">{INLINE_LINKS}</footer></article>
        <div id="comments"><ol class="commentlist"><li>{REMARK}<li>{REMARK}</ol></div></main></div>
        <div id="secondary" class="widget-area">{BLURB}{LINK_LIST}</div></div>""",
    "grid classes": f"""<nav class="navbar">{LINK_LIST}</nav><div class="container"><div class="row">
        <div class="col-md-8">{H1}{BODY}</div><div class="col-md-4">{LINK_LIST}</div></div></div>""",
    "utility classes": f"""<div class="flex h-16">{INLINE_LINKS}</div><div class="mx-auto max-w-2xl">{H1}
        <div class="mt-6 leading-7">{BODY}</div></div><div class="border-t py-8">{INLINE_LINKS}</div>""",
    "wiki": f"""<div id="mw-navigation">{LINK_LIST}{LINK_LIST}</div><div id="content" role="main">{H1}
        <div id="bodyContent"><div id="toc" role="navigation">{LINK_LIST}</div>{BODY}</div></div>
        <div id="footer">{BLURB}</div>""",
    "manual": f"""<div class="document"><div class="body" role="main"><section id="search-tips">
        {H1}{BODY}</section></div><div class="docsidebar" role="navigation">{LINK_LIST}</div></div>""",
    "roles only": f"""<div role="banner">{BLURB}</div><div role="main">{H1}{BODY}</div>
        <div role="complementary">{REMARK}</div><div role="contentinfo">{BLURB}</div>""",
    "custom elements": f"""<app-root><app-header>{INLINE_LINKS}</app-header><app-article>{H1}{BODY}
        </app-article><cookie-banner>{BLURB}</cookie-banner><app-footer>{BLURB}</app-footer>""",
    "hashed classes": f"""<div class="css-1x9"><header class="css-7qa">{INLINE_LINKS}</header><main>
        <div class="css-0zz">{H1}<div class="css-k3m">{BODY}</div></div></main></div>""",
    "block names": f"""<div class="site__nav">{LINK_LIST}</div><div class="story">{H1}
        <div class="story__share">{INLINE_LINKS}</div><div class="story__body">{BODY}</div>
        <div class="story__related">{BLURB}{LINK_LIST}</div></div>""",
    "advert inside": f"""<article>{H1}<p>{ONE}</p><div class="ad ad--inline">{BLURB}</div>
        <p>{TWO}</p><aside class="newsletter">{BLURB}</aside><p>{THREE}</p></article>""",
    "nested tables": f"""<center><table><tr><td colspan="2">{INLINE_LINKS}<tr><td>{LINK_LIST}<td><table><tr><td>
        <font face="serif">{H1}{BODY}</font></table></table></center>""",
    "line breaks": f"""<div id="menu">{INLINE_LINKS}</div><div id="text">{H1}{ONE}<br><br>{TWO}<br><br>
        {THREE}</div>""",
    "server form": f"""<form name="f" method="post"><div id="ctl00_TopMenu">{LINK_LIST}</div>
        <div id="ctl00_ContentPlaceHolder">{H1}{BODY}</div><div id="ctl00_Footer">{BLURB}</div>""",
    "microdata": f"""<nav>{INLINE_LINKS}</nav><div itemscope>{H1}<div itemprop="articleBody">{BODY}</div>
        <div itemprop="comment">{REMARK}</div><div itemprop="comment">{REMARK}</div></div>""",
    "long thread": f"""<article>{H1}{BODY}</article><section class="comments"><h2>Replies</h2>
        {f'<div class="comment"><b>Someone</b>{REMARK}</div>' * 30}</section>""",
    "teaser cards": f"""<main><article>{H1}{BODY}</article><section class="more-stories">
        {f'<article><h3><a href="/">{random_sentence(6)}</a></h3>{BLURB}</article>' * 4}</section></main>""",
    "consent first": f"""<div id="consent-dialog" role="dialog"><h2>Privacy</h2>{REMARK}{REMARK}
        </div><header>{LINK_LIST}</header><main>{H1}{BODY}</main>""",
    "title apart": f"""<header><nav>{LINK_LIST}</nav></header><div class="hero">{H1}</div>
        <div class="page-body">{BODY}</div><footer>{BLURB}</footer>""",
    "state classes": f"""<div class="layout no-ads with-sidebar"><div class="post comments-open">
        {H1}{BODY}</div><div class="sidebar">{BLURB}</div></div>""",
    "one block each": f"""<nav>{INLINE_LINKS}</nav><article>{H1}
        {"".join(f'<div class="text-block"><p>{text}</p></div>' for text in (ONE, TWO, THREE))}
        </article><footer>{LINK_LIST}</footer>""",
    "logo headline": f"""<header><h1><a href="/">The Site</a></h1>{LINK_LIST}</header>
        <article><h2>{TITLE}</h2>{BODY}</article><aside><h2>About</h2>{REMARK}</aside>""",
    "signup section": f"""<main><article>{H1}{BODY}</article><section class="subscribe">
        <h2>Stay in touch</h2>{BLURB}<form><input></form></section></main>""",
    "plain comments": f"""<article>{H1}{BODY}</article>
        <section id="comments"><h3>Comments</h3>{REMARK}{REMARK}</section>""",
    "other language": f"""<div id="kopf">{INLINE_LINKS}</div><div id="inhalt">{H1}{BODY}</div>
        <div id="seitenleiste">{LINK_LIST}</div><div id="fuss">{INLINE_LINKS}</div>""",
}
