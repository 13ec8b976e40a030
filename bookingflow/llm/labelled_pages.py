"""Small web pages, made up to train the classifier of text blocks.

The text of every block that belongs to the article starts with ``+``.
"""

LABELLED_PAGES = (
    """<html><head><title>Harbour</title></head><body>
    <header><a href="/">Daily Post</a><p>News since 1901</p></header>
    <nav><ul><li><a href="/a">World</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Culture</a></li></ul></nav>
    <article><h1>+New harbour opens</h1><p>+The new harbour opened on Monday after nine years of work. Two hundred boats came to see it.</p>
    <p>+It rained.</p><h2>+What comes next</h2><p>+The old harbour will become a park, says the <a href="/m">mayor</a>, and trees are to be planted in spring.</p>
    <div class="related"><h3>Read also</h3><a href="/x">Storm closes the old harbour</a></div>
    <p>+No date is set.</p>
    <section id="comments"><h3>Comments</h3><p>I went there on Monday and it was far too crowded for my taste, but the boats were nice.</p><p>Me too!</p></section></article>
    <aside><h3>Most read</h3><p>Ten things that you did not know about lighthouses and the people who keep them.</p></aside>
    <footer><p>Copyright Daily Post. All rights reserved by the publisher and its partners.</p></footer></body></html>""",
    """<body><div id="cookie-notice"><p>We use cookies to make this site work and to count our visitors. Read more in our policy.</p><button>Accept</button></div>
    <div class="menu"><a href="/">Start</a> <a href="/r">Recipes</a> <a href="/i">Imprint</a></div>
    <div id="content"><h1>+Bread without kneading</h1><p>+Mix flour, water, salt and very little yeast in a bowl and leave it alone until the next day.</p>
    <ul><li>+Flour</li><li>+Water</li><li>+Salt and yeast</li></ul><p>+Bake it in a hot pot with the lid on for half an hour, then without the lid until it is brown.</p><p>+Let it cool.</p></div>
    <div class="sidebar"><p>Our cook has worked in three countries and writes here every week about bread and soup.</p></div>
    <form action="/s"><p>Get our letter with a new recipe every week, free of charge.</p><label>Mail</label></form>
    <div class="ad">Buy the best oven now and save a lot.</div></body>""",
    """<body><div><a href="/">Home</a> | <a href="/f">Forum</a> | <a href="/h">Help</a></div>
    <div><h1>+How to tune a piano</h1></div>
    <div>+Start in the middle and tune the other notes by ear against it. It takes patience, and the strings move again for a day or two after they were turned.</div>
    <div>+A fork helps to find the first note. Most pianos are tuned to it, though some orchestras like to sit a little higher than that.</div>
    <div><a href="/1">Older posts</a> <a href="/2">Newer posts</a></div>
    <div class="footer">Made by hand in a small town by the sea.</div></body>""",
    """<body><nav><a href="/n">News</a><a href="/w">Weather</a></nav><div class="ad">Now two for the price of one, only this week.</div>
    <article><h1>+Short report</h1><p>+Yes.</p><p>+Snow fell.</p><p>+The roads are closed and the schools stay shut until they are clear again.</p></article>
    <footer>&copy; Weather office &middot; Write to us if you find a mistake on this page.</footer></body>""",
    """<body><main><h1>+Owls of the north</h1><p>+Snowy owls hunt by day. They nest on the ground, where both parents guard the eggs.</p>
    <div class="share-buttons"><a href="/t">Share</a></div><blockquote>+Nothing is as quiet as an owl.</blockquote><p>+See <a href="/o">our list of owls</a></p>
    <p>+<a href="/q">Owl calls</a></p><p>+They hoot at dusk.</p><p>+<a href="/v">Owls at sea</a></p></main>
    <aside class="newsletter">Never miss an owl: read our letter.</aside><div class="promo">Visit the owl park with your family at half the price.</div></body>""",
    """<body><div><a href="/s">Start</a> <a href="/g">Garden</a></div><div>Log in to write</div><div><a href="/j">Join us</a></div>
    <div><h2>+Moss in the lawn</h2></div><div>+Moss grows where grass is weak. Rake it out in spring, sow new seed on the bare spots and keep them wet for three weeks.</div>
    <div>+Lime helps on sour ground.</div><div>+It does nothing in the shade, where moss is at home and grass will never be strong.</div>
    <div><a href="/k">Lawn in winter</a></div><div>Seen 812 times</div><div><a href="/l">Report this page</a></div></body>""",
    """<body class="home"><header><a href="/">Lamps</a></header><div class="elementor-widget"><div class="widget-container"><h1>+Oil lamps in old houses</h1>
    <p>+Before the wires came, every room had a lamp on the table and another one by the stairs, and somebody had to fill them all before dusk.</p>
    <p>+The glass was cleaned with paper.</p><p>+Most of these lamps were sold later, but a few still hang in the kitchens of farms, where they are lit when the power fails.</p></div></div>
    <div class="social">Follow us for more</div><div class="widget tags"><a href="/t/l">lamps</a> <a href="/t/o">oil</a></div><div class="widget">Visitors today: 311</div><footer>The lamp club, since 1988.</footer></body>""",
    """<body><form id="aspnetForm" action="/page"><div class="menu"><a href="/">Home</a> <a href="/c">Contact</a></div><h1>+Opening hours of the baths</h1>
    <p>+The baths are open from seven in the morning until nine at night, except on Mondays, when the water is changed and the floors are cleaned.</p><p>+Children swim for free.</p>
    <p>+In summer the outdoor pool opens as well, if the weather allows it and enough guards are there to watch the deep end.</p><div class="footer">Town hall, second floor, room twelve.</div></form></body>""",
    """<body><div class="layout has-sidebar no-comments"><div><h2>+A bridge for toads</h2><p>+Every spring hundreds of toads cross the road by the mill, and every spring volunteers carry them over in buckets so that no car hits them.</p>
    <p>+Now they get a tunnel.</p><p>+It is half a metre wide and runs under the road to the pond, with a low fence on both sides that leads the animals to its mouth.</p></div>
    <div class="sidebar"><a href="/a">Archive</a> <a href="/b">Board</a></div></div></body>""",
    """<body><div id="page"><h1>+Why tea turns bitter</h1><p>+Leaves that stay in hot water for too long give off tannins, which taste bitter and leave the tongue dry, so take them out after three minutes.</p>
    <p>+Green tea wants cooler water.</p><div class="social-article"><p>+Some people like the bitter taste and let the pot stand on the stove all day, as it was done in the north, where the tea was drunk with salt and butter.</p></div>
    <div class="share">Share this text</div></div><div id="comments"><h3>3 replies</h3><div class="comment"><p>My grandmother always kept the leaves in, and nobody ever complained about her tea, so I think that this is a matter of taste and not of minutes.</p></div>
    <div class="comment"><p>Thanks!</p></div><div class="comment"><p>I tried it with cooler water this morning and it was indeed much better than what I have been drinking for the last twenty years.</p></div></div>
    <div class="newsletter"><p>Write your address in the field below and we will send you one long letter about tea every month, with offers from our partners.</p></div></body>""",
    """<body><nav><a href="/">Zoo</a></nav><div class="ad">New shoes for the whole family, now at half the price.</div><article><h1>+A young bear</h1><p>+It was born in January.</p></article><footer>Zoo of the town, open all year.</footer></body>""",
    """<body><nav><a href="/">Mills</a></nav><article><div class="wp-widget text"><h1>+Flour from stone</h1><p>+The upper stone turns and the lower one rests, and the grain is torn open between them on its way to the rim.</p><p>+It takes time.</p>
    <h2>+Water or wind</h2><p>+Water mills ran all year unless the stream froze, while wind mills stood still for days in summer and then worked through the night.</p><p>+Both are rare now.</p></div></article></body>""",
    """<body><form action="/go"><h2>+Ferry over the lake</h2><p>+The ferry leaves every half hour from the small harbour below the church and takes twenty minutes to the other side.</p><p>+Dogs may come along.</p>
    <p>+Tickets are sold on board, but only for coins, because the machine has no connection in the middle of the lake.</p></form></body>""",
    """<body><div class="content-with-sidebar"><h1>+Mending a tyre</h1><p>+Find the hole by holding the tube under water, mark it, and roughen the rubber around it before the glue goes on.</p>
    <p>+Wait until the glue is dry to the touch, then press the patch on it with your thumb for as long as you can bear.</p></div></body>""",
    """<body><div><a href="/">Start</a></div><div class="social-wall theme"><h1>+Snow on palms</h1><p>+It snowed on the island for the first time in forty years, and people ran out in their slippers to take pictures of it.</p><p>+By noon it was gone.</p></div><div class="share">Send it to a friend</div></body>""",
    """<html><head><title>Coal</title><h1>+Coal from wood</h1><p>+A heap of logs is covered with earth and lit from within, so that it smoulders for a week without ever catching fire.<p>+The smoke tells when it is done.
    <p>+White smoke means water, blue smoke means that the coal itself begins to burn and the heap must be closed.""",
    """<body><div class="widget-area theme"><h2>+Ice on the canal</h2><p>+The ice on the canal is now ten centimetres thick, and the town has opened it for skaters between the two bridges.</p><p>+Take care near the reeds, where warm water comes up from the ground and the ice stays thin all winter.</p></div></body>""",
    """<p>+Bees find their way home by the sun and by what they saw on the way out, such as a lone tree or a white wall.</p><p>+Never move a hive by a few metres only.</p><p>+They would return to the old place and sit there in the grass until the night took them, one by one.</p>""",
    """<body><div><a href="/">Club</a></div><p>+We row on Tuesdays.</p><p>+Beginners are welcome and get a place in the big boat, between two people who have done this for years.</p></body>""",
)
