"""English word lists used to classify question tokens as template slots or literals."""

# Spelled-out numbers.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, area, mass, volume, time, speed, currency and proportion.
UNIT_WORDS = """
mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres
meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
acre acres hectare hectares
mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
second seconds minute minutes hour hours day days week weeks month months year years
mph kph knots
cent cents dollar dollars euro euros pence yen rupee rupees peso pesos
percent degree degrees
""".split()

# Common sentence-initial words, which are not treated as names when capitalized.
SENTENCE_STARTERS = """
a an the this that these those each every all some any no both
i you he she it we they his her its our their my your there
what which who whom whose when where why how
if and but or so then because although while since now also however
after before at by during for from in of on to with without
is are was were do does did has have had can could will would should
assume calculate compute consider determine estimate evaluate explain find given let prove show simplify solve suppose
""".split()
