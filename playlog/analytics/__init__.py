"""Analytics for songs, setlists, fans and audiences.

Most functions take the *plays* or *visits* fact tables defined in ``playlog.models.facts``. A user is assumed to
have heard every play at a show they attended. The *calendar* is the set of distinct dates across all plays.
"""
