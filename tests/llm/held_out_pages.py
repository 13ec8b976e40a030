"""Small web pages, made up to test the classifier of text blocks, which never saw them.

The text of every block that belongs to the article starts with ``+``.
"""

HELD_OUT_PAGES = (
    """<html><head><meta charset=utf-8><title>Salt</title><p>+Salt was once worth its weight in silver, and towns that sold it grew rich and built high walls around their storehouses.
    <p>+Today it melts snow.<p>+Trucks spread it on the roads in winter, from where it runs into the ditches and harms the trees that stand along them.""",
    """<body><header><a href="/">Hill News</a></header><article><h1>+School bus stays</h1><div class="elementor-widget"><p>+The bus to the upper village will keep running next year, the council said on Tuesday after a long debate about money.</p>
    <p>+Twelve children use it.</p></div></article><aside><p>Read our list of the ten finest walks in the hills, with maps and places to eat on the way.</p></aside><footer>Hill News, printed weekly.</footer></body>""",
    """<body class="navy-theme"><div class="navy-theme"><nav><a href="/1">One</a><a href="/2">Two</a></nav><div class="post tags"><h1>+How glue holds</h1><p>+Glue flows into the small gaps of two rough faces and hardens there, so that neither can slide past the other any more.</p>
    <p>+Smooth faces have to be sanded first, or the joint will break as soon as somebody leans on it.</p></div></div></body>""",
    """<body><div class="cookie-banner">This site stores small files on your device to count its visitors and to show offers that fit you.</div><main><h1>+Rain at last</h1><p>+After ten dry weeks it rained for two days, and the river rose by almost a metre at the old gauge near the ferry.</p>
    <p>+Farmers were glad.</p></main><div class="related-posts"><a href="/x">Drought in the south</a><a href="/y">River low</a></div><section class="comments"><p>We measured forty litres in our garden, which is more than in the whole of spring and summer taken together.</p><p>Same here</p></section></body>""",
    """<body><div><a href="/">Start</a> | <a href="/m">Map</a></div><div><h1>+Knots for beginners</h1></div><div>+Take the end in your right hand, lay it over the standing part and pull it through the loop from below, then tighten both.</div>
    <div>+This knot never slips.</div><div>+Sailors tie it with one hand while they hold on to the mast with the other, which takes some practice on dry land.</div><div><a href="/n">Next page</a></div></body>""",
    """<body><form method=post><h1>+Train times</h1><p>+The first train leaves at five in the morning and the last one shortly before midnight, on holidays an hour later than on other days.</p>
    <p>+Bicycles travel free of charge outside of the rush hours, as long as there is room for them in the last carriage.</p></form></body>""",
)
