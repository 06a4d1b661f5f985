"""Plans that compose operators into indicators, reports, tract analytics and audits."""
