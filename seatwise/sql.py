"""Reference SQL for DuckDB, by query name, over the election tables
registered as views under their own names. The tests compare each query
with its SQL."""

from __future__ import annotations

from seatwise.plans import closing, intake, reports, seats, tallies
from seatwise.sources import nominations, published
from seatwise.streaming import timeline


def reference_sql() -> dict[str, str]:
    return {
        "candidate_tally": tallies.CANDIDATE_TALLY_SQL,
        "party_tally": tallies.PARTY_TALLY_SQL,
        "invalid_tally": tallies.INVALID_TALLY_SQL,
        "electorate": tallies.ELECTORATE_SQL,
        "party_votes": tallies.PARTY_VOTES_SQL,
        "total_votes": tallies.TOTAL_VOTES_SQL,
        "district_winners": seats.DISTRICT_WINNERS_SQL,
        "direct_seats": seats.DIRECT_SEATS_SQL,
        "qualified_parties": seats.QUALIFIED_PARTIES_SQL,
        "state_party_votes": seats.STATE_PARTY_VOTES_SQL,
        "quotient_ranking": seats.QUOTIENT_RANKING_SQL,
        "initial_seats": seats.INITIAL_SEATS_SQL,
        "minimum_seats": seats.MINIMUM_SEATS_SQL,
        "national_divisor": seats.NATIONAL_DIVISOR_SQL,
        "party_seats": seats.PARTY_SEATS_SQL,
        "state_party_seats": seats.STATE_PARTY_SEATS_SQL,
        "list_seats": seats.LIST_SEATS_SQL,
        "remaining_list": seats.REMAINING_LIST_SQL,
        "elected_members": seats.ELECTED_MEMBERS_SQL,
        "member_roster": seats.MEMBER_ROSTER_SQL,
        "member_turnover": seats.MEMBER_TURNOVER_SQL,
        "vacant_seats": seats.VACANT_SEATS_SQL,
        "overhang_seats": seats.OVERHANG_SEATS_SQL,
        "overhang_report": seats.OVERHANG_REPORT_SQL,
        "party_seats_majority": seats.PARTY_SEATS_MAJORITY_SQL,
        "seat_composition": seats.SEAT_COMPOSITION_SQL,
        "threshold_scenarios": seats.THRESHOLD_SCENARIOS_SQL,
        "turnout": reports.TURNOUT_SQL,
        "turnout_by_state": reports.TURNOUT_BY_STATE_SQL,
        "winner_margins": reports.WINNER_MARGINS_SQL,
        "loser_margins": reports.LOSER_MARGINS_SQL,
        "closest_races": reports.CLOSEST_RACES_SQL,
        "parties_with_votes": reports.PARTIES_WITH_VOTES_SQL,
        "candidate_results": reports.CANDIDATE_RESULTS_SQL,
        "party_results": reports.PARTY_RESULTS_SQL,
        "state_results": reports.STATE_RESULTS_SQL,
        "leading_party": reports.LEADING_PARTY_SQL,
        "party_share": reports.PARTY_SHARE_SQL,
        "leading_candidate": reports.LEADING_CANDIDATE_SQL,
        "candidate_share": reports.CANDIDATE_SHARE_SQL,
        "popularity": reports.POPULARITY_SQL,
        "national_vote_shares": reports.NATIONAL_VOTE_SHARES_SQL,
        "district_overview": reports.DISTRICT_OVERVIEW_SQL,
        "district_flips": reports.DISTRICT_FLIPS_SQL,
        "validate_ballots": intake.VALIDATE_BALLOTS_SQL,
        "redeem_ballots": intake.REDEEM_BALLOTS_SQL,
        "ballot_intake": intake.REDEEM_BALLOTS_SQL,
        "live_tally": intake.LIVE_TALLY_SQL,
        "merge_tally": intake.MERGE_TALLY_SQL,
        "partial_results_stream": intake.PARTIAL_RESULTS_SQL,
        "results_timeline": timeline.RESULTS_TIMELINE_SQL,
        "election_close": closing.ELECTION_CLOSE_SQL,
        "token_reuse_audit": intake.TOKEN_REUSE_AUDIT_SQL,
        "voter_check_in": intake.VOTER_CHECK_IN_SQL,
        "participation_register": intake.PARTICIPATION_SQL,
        "turnout_profile": intake.TURNOUT_PROFILE_SQL,
        "polling_reconciliation": intake.POLLING_RECONCILIATION_SQL,
        "ballot_options": intake.BALLOT_OPTIONS_SQL,
        "roll_changes": published.ROLL_CHANGES_SQL,
        "load_geography": nominations.LOAD_GEOGRAPHY_SQL,
    }
