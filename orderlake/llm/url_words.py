"""Seed words used to bootstrap the URL classifier."""

# Hostname words that indicate gambling, adult, pharma spam, piracy, scam or advertising sites.
BLOCKED_WORDS = """
    baccarat bet bets betting blackjack bookmaker casino casinos gamble gambling jackpot lottery
    poker roulette slots sportsbook
    adult camgirl erotic escort escorts fetish hentai nude nudes porn porno sex sexy xxx
    cialis pill pills steroids tramadol viagra xanax
    cracked keygen torrent torrents warez
    counterfeit malware payday phishing replica scam
    ads adserver adtrack backlinks clickbait linkfarm popunder popups spam
""".split()

# Words that are common in the hostnames and paths of benign sites.
BENIGN_WORDS = """
    about academy alphabet archive article articles author better between blog book books business
    category city college community contact council course culture data design docs education energy
    essex events example family food forum garden government guide health help history home index
    institute journal kitchen learn library local magazine manual market media museum music nature
    network news online open page paper people photo post press project public question recipe
    report research review roads school science search service shop society software sport story
    student study support sussex team tech times topic travel university weather wiki world www
""".split()
