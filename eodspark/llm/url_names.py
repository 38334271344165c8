"""Names as they occur in hosts and paths of unwanted and of ordinary sites,
from which the URL classifier learns. Words of one name stand together."""

UNWANTED = """
online casino; casino win; casino bonus; free spins; free bets; sports betting; bet now; best bets; live poker; poker room;
slots jackpot; slot machine; big jackpot; roulette win; blackjack casino; gambling online; lottery winner; bingo bonus; bookmaker odds
cheap pills; diet pills; pills online; buy viagra; cheap viagra; cialis online; no prescription; generic levitra; weight loss pills
replica watches; fake rolex; cheap replica; cheap handbags outlet; free iphone; free giftcard; claim prize; prize winner; free robux
payday loans; fast payday; instant loans; quick cash; easy cash; debt relief; get rich; crypto doubler; bitcoin doubler; forex signals
porn videos; free porn; sex cams; live sex; adult cams; xxx videos; xxx tube; nude pics; escorts; hentai; milf; hot singles; hookup
ads track; ads server; adserver; ad click; click track; tracker pixel; popunder; popup ads; doubleclick; affiliate clicks; banner ads
spam farm; link farm; spam mail; spam links; comment spam; spam bot; seo backlinks; buy backlinks; buy followers; cheap traffic; traffic bot; parked domain
warez; free cracks; keygen; serial crack; cracked apk; torrent warez; malware; phishing login; free hacks
"""

ORDINARY = """
www; blog; m; mail; shop; forum; wiki; docs; static; en; news today; daily news; city news; local paper; evening post; morning herald
public library; free library; university; state college; high school; science museum; art museum; history museum; research institute
city council; county court; health service; general hospital; family doctor; dental care; weight training; heart health; pharmacy
garden club; green garden; house garden; home kitchen; easy recipes; quick recipes; cooking recipes; bread bakery; coffee house; farm shop
family farm; organic market; dairy; book shop; online books; music shop; record store; watches repair; clock maker
travel guide; city travel; hotel guide; train tickets; bike track; race track; running track; football club; sports club; tennis club
chess club; live music; live theatre; film review; movie guide; photo gallery; video lessons; radio station; weather report; best walks
open source; free software; software docs; developer blog; python guide; data science; computer history; web design; mail archive
open forum; help centre; online course; language school; learn german; bank; savings bank; credit union; home loans; insurance
tax office; law office; job centre; charity; church; animal shelter; bird watch; nature park; national park; water works; energy
about; contact; article; archive; index; page; post; story; category; tag; search; product; images; download; login; user; terms
first aid; big data; hot springs; room plans; machine tools; now and then; traffic news; relief fund; nobel prize; winner takes; signals
"""
