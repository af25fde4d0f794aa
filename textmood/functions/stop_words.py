"""The default stop word list."""

# English stop words excluded from word counts, in their cleaned form and sorted alphabetically.
STOP_WORDS = tuple("""
    a about above after again ain all am an and any are as at be because been before being below
    between both but by can d did didnt do does doing down during each few for from further had has
    have having he her here hers herself him himself his how i id if im in into is it its itself ive
    just ll m ma me more most my myself no not now o of on once only or other our ours ourselves out
    own re s same she shes should shouldve so some such t than that thatll the their theirs them
    themselves then there these they this those through to too under until up ve very was we were
    what when where which while who whom why will with won y you youd youll your youre yours
    yourself yourselves youve
    """.split())
