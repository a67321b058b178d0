"""A synthetic seven-user test network with hand-computed expected reports.

User 5 has no friends, users 3 and 4 have no mutual friends, user 2's friend list is unsorted, and
id 10 sorts differently as a string and as a number.
"""

from datetime import date

AS_OF = date(2020, 1, 1)

ADJACENCY = [
    "0\t1,2,3",
    "1\t0,2,3,10",
    "2\t10,3,1,0",
    "3\t0,1,2,4",
    "4\t3",
    "5\t",
    "10\t1,2",
]
PROFILES = [
    "0,Ada,x,1 Oak St,Austin,Texas,x,x,x,01/01/1990",
    "1,Ben,x,2 Elm St,Boise,Idaho,x,x,x,7/1/1980",
    "2,Cy,x,3 Ash St,Chicago,Illinois,x,x,x,2/29/2000",
    "3,Dee,x,4 Fir St,Denver,Colorado,x,x,x,12/31/1969",
    "4,Eli,x,5 Yew St,Eugene,Oregon,x,x,x,6/15/1955",
    "5,Flo,x,6 Bay St,Fresno,California,x,x,x,3/3/1975",
    "10,Gil,x,7 Gum St,Gary,Indiana,x,x,x,10/10/2010",
]

MUTUAL_FRIENDS = [
    "0,1\t2, 3",
    "0,2\t1, 3",
    "0,3\t1, 2",
    "1,10\t2",
    "1,2\t0, 3, 10",
    "1,3\t0, 2",
    "2,10\t1",
    "2,3\t0, 1",
    "3,4\t",
]
TOP_PAIRS = [
    "1,2\t3",
    "0,1\t2",
    "0,2\t2",
    "0,3\t2",
    "1,3\t2",
    "2,3\t2",
    "1,10\t1",
    "2,10\t1",
    "3,4\t0",
]
PROFILES_OF_1_AND_2 = ["1,2\t[Ada:Austin,Dee:Denver,Gil:Gary]"]
AGE_RANKING = [
    "4\t5 Yew St,Eugene,Oregon\t50.0000",
    "3\t4 Fir St,Denver,Colorado\t38.2500",
    "0\t1 Oak St,Austin,Texas\t36.3333",
    "2\t3 Ash St,Chicago,Illinois\t32.0000",
    "10\t7 Gum St,Gary,Indiana\t29.5000",
    "1\t2 Elm St,Boise,Idaho\t27.2500",
]
