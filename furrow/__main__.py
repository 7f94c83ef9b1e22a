from furrow.cli import main

raise SystemExit(main())
