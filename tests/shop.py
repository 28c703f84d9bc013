"""Vendor files for a fictional shop, small enough to calculate the expected results by hand."""

from pathlib import Path

from feedmill.sources.feeds import CUSTOMERS, INVENTORY, SALES
from tests.support import write_csv

FIRST_DELIVERY = {
    SALES: [
        "S2,ladle,C1,2024-03-01,2,10.00,ST1,",
        "S3, LADLE ,C1,03/01/2024,2,10.0,ST2,sent again",
        "S4,RAKE,C1,Mar 01 2024,1,24.99,ST1,",
        "S5,LADLE,C2,2024/03/02,3,9.00,,",
        "S6,RAKE,,2024-03-02,1,24.99,ST1,no customer",
        "S7,TWINE,C3,2024-03-02,1,$3,ST1,bad price",
        "S8,GHOST,C404,2024-03-02,-1,5.00,ST1,unknown ids",
        "S9,RAKE,C2",
    ],
    INVENTORY: [
        "LADLE,Oak Ladle,kitchen WARE,40,10,3.00,2024-02-01,Norvik",
        "LADLE, Oak Ladle ,kitchen WARE,15,10,4.00,Mar 1 2024,Norvik",
        "RAKE,Rake,GARDEN,0,5,30.00,03/01/2024,",
        "TWINE,Twine,garden,5,5,1.00,2024-03-01,Lund",
        "POT,Pot,Garden,16,10,2.00,2024-03-01,Lund",
    ],
    CUSTOMERS: [
        "C1,ADA LIND,Ada@Shop.example,5550101,Oslo,2023-01-05,plus",
        "C2,bo berg,bo@,555-0102,Oslo,2023-02-01,STARTER",
        "C3,Cy Dahl,cy@shop.example,,Bergen,soon,Plus",
    ],
}

SECOND_DELIVERY = {
    SALES: [
        "S1,LADLE,C1,2024/03/01,2,10,ST3,smaller id",
        "S10,POT,C3,2023-12-24,4,2.50,ST1,late",
    ],
    INVENTORY: [
        "LADLE,Oak Ladle,Kitchen Ware,99,10,3.50,2024-02-15,stale",
        "RAKE,Rake,Garden,50,5,20.00,2024-03-05,Lund",
    ],
    CUSTOMERS: ["C2,Bo Berg,bo@shop.example,555-0102,Oslo,2023-02-01,Plus"],
}


def write_delivery(landing_dir: Path, name: str, delivery: dict) -> str:
    for feed, lines in delivery.items():
        write_csv(landing_dir / feed.name / f"v01_{name}.csv", feed, *lines)
    return str(landing_dir)
