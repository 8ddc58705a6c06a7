"""DataFrame operators, grouped by area.

* ``analytics`` - sales and cast rankings, counts, column profiles;
* ``catalog``   - film lists, genre/director sets, search, products;
* ``documents`` - nested film documents and genre-based recommendations;
* ``migrate``   - schema clean-up steps;
* ``quality``   - key, foreign-key and sign-up checks;
* ``customers`` - profiles, registration, profile updates, top-ups;
* ``carts``     - carts, order lines and cart commands;
* ``ledger``    - checkout, settlement, stock, alerts, wallets, promos, totals;
* ``purge``     - cascading deletes and city purges;
* ``baskets``   - films bought in the same order;
* ``recommend`` - film recommendations learned from purchases;
* ``history``   - past states of customer accounts;
* ``costars``   - distances between actors;
* ``events``    - requests and changes taken from the event log;
* ``sequence``  - running totals and row numbers that split hot groups.
"""
